-- uses: initial_geometry
WITH track AS (
    SELECT run_id, particle_id, sim_time, sqrt((x - x0) ^ 2 + (y - y0) ^ 2 + (z - z0) ^ 2) AS displacement,
           sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2 + (z - lag(z) OVER w) ^ 2) AS step
    FROM (SELECT DISTINCT * FROM positions)
    JOIN initial_geometry USING (run_id, particle_id)
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND isfinite(z0)
    WINDOW w AS (PARTITION BY run_id, particle_id ORDER BY sim_time)
)
SELECT run_id, particle_id, count(*) AS n_points, max(sim_time) AS last_time,
       arg_max(displacement, sim_time) AS final_displacement, max(displacement) AS max_displacement,
       coalesce(sum(step), 0) AS track_length
FROM track
GROUP BY ALL
