-- The snapshot of each soil column that serves each standard time.
SELECT run_id, folder, wanted_time, min(sim_time) AS sim_time
FROM runs
JOIN timesteps USING (run_id)
JOIN unnest([0.001, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0]::DOUBLE[]) AS w(wanted_time) ON sim_time >= wanted_time
WHERE setup = 'column'
GROUP BY ALL
