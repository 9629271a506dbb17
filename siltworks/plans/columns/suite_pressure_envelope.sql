-- uses: pairs, column_snapshots
SELECT folder, wanted_time, band, count(*) AS n_runs, min(value) AS low, median(value) AS middle, max(value) AS high
FROM (
    SELECT folder, run_id, wanted_time, (floor(y * 10) + 10)::INT AS band, avg(pore_pressure) / -10000 AS value
    FROM pairs JOIN column_snapshots USING (run_id, sim_time)
    WHERE isfinite(pore_pressure) AND y >= -1 AND y < 0
    GROUP BY ALL
)
GROUP BY ALL
