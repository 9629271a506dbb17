SELECT run_id, folder || '/' || dir_name AS run_path, split_part(run_path, '.', 1) || '.pdf' AS figure_path,
       count(*) OVER (PARTITION BY figure_path) AS n_sharing, coalesce(n, 0) AS n_timesteps, first_time, last_time
FROM runs
LEFT JOIN (
    SELECT run_id, count(DISTINCT timestep) AS n, min(sim_time) AS first_time, max(sim_time) AS last_time
    FROM timesteps
    GROUP BY ALL
) USING (run_id)
WHERE list_contains(string_split(dir_name, '.'), 'uda')
