-- The particle that started nearest to each gauge, in each run of the gauge's setup.
-- uses: initial_geometry
SELECT gauge_id, run_id, particle_id, x0, y0, z0,
       (x0 - x) * (x0 - x) + (y0 - y) * (y0 - y) + (z0 - z) * (z0 - z) AS squared_distance
FROM initial_geometry JOIN gauges USING (setup)
WHERE isfinite(z0)
QUALIFY row_number() OVER (PARTITION BY gauge_id, run_id ORDER BY squared_distance, particle_id) = 1
