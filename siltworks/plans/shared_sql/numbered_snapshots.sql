-- The index with each run's snapshots numbered from 0.
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY sim_time, timestep) - 1 AS snapshot_no,
       count(*) OVER (PARTITION BY run_id) AS n
FROM (SELECT DISTINCT * FROM timesteps)
