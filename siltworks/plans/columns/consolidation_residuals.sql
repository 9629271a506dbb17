-- uses: pairs, drainage_modes
SELECT run_id, sim_time, count(*) AS n_points, avg(residual) AS bias, sqrt(avg(residual ^ 2)) AS rmse,
       max(abs(residual)) AS max_abs_error
FROM (
    SELECT run_id, sim_time,
           pore_pressure / -10000 - sum(amplitude * cos(wave * (y + 1)) * exp(-wave * wave * sim_time)) AS residual
    FROM pairs JOIN runs USING (run_id), drainage_modes
    WHERE setup = 'column' AND sim_time > 0 AND isfinite(pore_pressure) AND y BETWEEN -1 AND 0
    GROUP BY run_id, sim_time, particle_id, pore_pressure
)
GROUP BY ALL
