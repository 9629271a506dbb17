-- uses: numbered_snapshots
SELECT run_id, sim_time, particle_id, min(snapshot_no) AS snapshot_no, n // 5 AS stride, pore_pressure
FROM pressures JOIN numbered_snapshots USING (run_id, sim_time)
WHERE snapshot_no % nullif(n // 5, 0) = 0
GROUP BY ALL
