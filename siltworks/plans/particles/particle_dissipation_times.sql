-- uses: finite_pressures
WITH series AS (
    SELECT run_id, particle_id, sim_time AS t, abs(pore_pressure) AS m, lag(t) OVER w AS t0, lag(m) OVER w AS m0
    FROM finite_pressures
    WINDOW w AS (PARTITION BY run_id, particle_id ORDER BY sim_time)
), peaks AS (
    SELECT run_id, particle_id, max(m) AS peak, first(t ORDER BY m DESC, t) AS peak_time FROM series GROUP BY ALL
)
SELECT run_id, particle_id, peak, peak_time,
       arg_min(t0 + (t - t0) * (m0 - peak / 2) / nullif(m0 - m, 0), t) FILTER (t > peak_time AND m <= peak / 2) AS t50,
       arg_min(t0 + (t - t0) * (m0 - peak / 10) / nullif(m0 - m, 0), t) FILTER (t > peak_time AND m <= peak / 10) AS t90
FROM series JOIN peaks USING (run_id, particle_id)
WHERE peak > 0
GROUP BY ALL
