-- uses: pairs
SELECT run_id, sim_time, floor(x * 10)::INT AS cell_x, floor(y * 10)::INT AS cell_y, count(*) AS n_particles,
       avg(pore_pressure) AS mean_pressure, min(pore_pressure) AS min_pressure, max(pore_pressure) AS max_pressure
FROM pairs JOIN runs USING (run_id)
WHERE setup = 'beam' AND isfinite(pore_pressure) AND x >= 0 AND x < 1.2 AND y >= -0.9 AND y < 0.1
GROUP BY ALL
