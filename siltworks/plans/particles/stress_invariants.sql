-- uses: invariants, finite_pressures
SELECT run_id, sim_time, particle_id, p_mean, q_dev, pore_pressure
FROM invariants LEFT JOIN finite_pressures USING (run_id, sim_time, patch, matl, particle_id)
