-- uses: midline_history
WITH segments AS (
    SELECT run_id, sim_time, atan2(lead(y) OVER w - y, lead(x) OVER w - x) AS angle, row_number() OVER w - 1 AS k,
           count(*) OVER (PARTITION BY run_id, sim_time) - 1 AS n
    FROM midline_history
    WINDOW w AS (PARTITION BY run_id, sim_time ORDER BY x0)
)
SELECT run_id, sim_time, n AS n_segments, sum(weight * sin(angle)) / (3 * n) AS sin_integral,
       sum(weight * cos(angle)) / (3 * n) AS cos_integral
FROM (SELECT *, CASE WHEN k IN (0, n - 1) THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END AS weight FROM segments)
WHERE k < n
GROUP BY run_id, sim_time, n
