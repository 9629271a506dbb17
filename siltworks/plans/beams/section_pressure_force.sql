-- uses: section_points
SELECT run_id, sim_time, x0, count(*) AS n_points, n_points = section_size AS complete,
       coalesce(sum((lower_pressure + pore_pressure) / 2 * (y0 - lower_y0)), 0) AS pressure_integral,
       pressure_integral * 0.1 AS water_force
FROM section_points
GROUP BY run_id, sim_time, x0, section_size
