-- uses: midline_history
SELECT run_id, sim_time, count(*) AS n_points, avg(residual) AS bias, sqrt(avg(residual ^ 2)) AS rmse,
       max(abs(residual)) AS max_abs_error
FROM (SELECT *, y - y0 + 5400 / (24 * 2250) * x ^ 2 * (6 - 4 * x + x ^ 2) AS residual FROM midline_history)
WHERE sim_time >= 0.02
GROUP BY ALL
