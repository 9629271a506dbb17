-- The finite places of the mid-line particles of each beam, in all its snapshots.
-- uses: initial_geometry
SELECT DISTINCT run_id, sim_time, particle_id, x0, y0, x, y
FROM (
    SELECT * FROM initial_geometry WHERE setup = 'beam'
    QUALIFY row_number() OVER (PARTITION BY run_id, x0 ORDER BY abs(y0 + 0.15), particle_id) = 1
)
JOIN positions USING (run_id, particle_id)
WHERE isfinite(x) AND isfinite(y)
