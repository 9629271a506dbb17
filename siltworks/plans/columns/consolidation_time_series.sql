-- uses: sampled_particles, finite_pressures, drainage_modes
SELECT run_id, particle_id, sim_time, depth, pore_pressure / 10000 AS pressure_norm,
       sum(amplitude * cos(wave * depth) * exp(-wave * wave * sim_time)) AS analytic
FROM sampled_particles JOIN finite_pressures USING (run_id, particle_id), drainage_modes
GROUP BY ALL
