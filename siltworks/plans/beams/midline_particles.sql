-- uses: initial_geometry
SELECT run_id, x0, particle_id, y0, y0 + 0.15 AS above_midline
FROM initial_geometry
WHERE setup = 'beam'
QUALIFY row_number() OVER (PARTITION BY run_id, x0 ORDER BY abs(y0 + 0.15), particle_id) = 1
