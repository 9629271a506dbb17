-- uses: pairs
WITH levels AS (
    SELECT run_id, sim_time, y, avg(pore_pressure / -10000) AS v
    FROM pairs JOIN runs USING (run_id)
    WHERE setup = 'column' AND sim_time > 0 AND isfinite(pore_pressure) AND y BETWEEN -1 AND 0
    GROUP BY ALL
), strips AS (
    SELECT *, (v + lag(v) OVER w) / 2 * (y - lag(y) OVER w) AS strip
    FROM levels
    WINDOW w AS (PARTITION BY run_id, sim_time ORDER BY y)
)
SELECT *, bool_or(degree >= 0.5) OVER (PARTITION BY run_id ORDER BY sim_time) AS half_reached
FROM (SELECT run_id, sim_time, count(*) AS n_levels, 1 - sum(strip) / (max(y) - min(y)) AS degree FROM strips GROUP BY ALL)
WHERE n_levels >= 2
