-- uses: sensor_particles, invariants
SELECT gauge_id, run_id, sim_time, particle_id, p_mean, q_dev,
       p_mean - lag(p_mean) OVER w AS delta_p, q_dev - lag(q_dev) OVER w AS delta_q
FROM sensor_particles JOIN invariants USING (run_id, particle_id)
WINDOW w AS (PARTITION BY gauge_id, run_id ORDER BY sim_time)
