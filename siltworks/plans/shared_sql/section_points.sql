-- The pressures of beam particles with their section and the particle below them.
-- uses: initial_geometry, finite_pressures
SELECT run_id, sim_time, x0, section_size, y0, pore_pressure,
       lag(y0) OVER upward AS lower_y0, lag(pore_pressure) OVER upward AS lower_pressure
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, x0) AS section_size FROM initial_geometry WHERE setup = 'beam')
JOIN finite_pressures USING (run_id, particle_id)
WINDOW upward AS (PARTITION BY run_id, sim_time, x0 ORDER BY y0, particle_id)
