WITH states AS (
    SELECT run_id, sim_time, particle_id, NOT isfinite(unnest([x, y, z])) AS bad FROM positions
    UNION ALL SELECT run_id, sim_time, particle_id, NOT isfinite(pore_pressure) FROM pressures
)
SELECT run_id, onset_time,
       count(DISTINCT particle_id) FILTER (sim_time = onset_time AND bad) AS n_bad,
       count(DISTINCT particle_id) FILTER (sim_time = onset_time) AS n_particles,
       min(particle_id) FILTER (sim_time = onset_time AND bad) AS first_particle_id,
       max(sim_time) FILTER (sim_time < onset_time) AS last_clean_time
FROM states
JOIN (SELECT run_id, min(sim_time) AS onset_time FROM states WHERE bad GROUP BY ALL) USING (run_id)
GROUP BY ALL
