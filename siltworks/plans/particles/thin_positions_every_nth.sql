-- uses: numbered_snapshots
SELECT run_id, sim_time, particle_id, min(snapshot_no) AS snapshot_no, patch, matl, x, y, z
FROM positions JOIN numbered_snapshots USING (run_id, sim_time)
WHERE snapshot_no % 3 = 0 OR snapshot_no = n - 1
GROUP BY ALL
