-- uses: pairs
SELECT run_id, sim_time, particle_id,
       row_number() OVER (PARTITION BY run_id, sim_time ORDER BY y, particle_id) AS point_no, x, y, z, pore_pressure
FROM pairs
WHERE isfinite(pore_pressure) AND x BETWEEN 0.03 AND 0.07 AND z BETWEEN -0.02 AND 0.02 AND y BETWEEN 0 AND 1
