-- uses: pairs
SELECT run_id, sim_time, count(*) OVER (PARTITION BY run_id, sim_time) AS n_pairs, particle_id, x, y, pore_pressure
FROM pairs
WHERE isfinite(x) AND isfinite(y) AND isfinite(pore_pressure)
QUALIFY row_number() OVER (PARTITION BY run_id, sim_time ORDER BY abs(pore_pressure) DESC, particle_id) = 1
