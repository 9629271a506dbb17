WITH finished AS (
    SELECT run_id, (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS wall
    FROM log_lines
    GROUP BY run_id
    HAVING bool_or(message = 'Run complete') AND NOT bool_or(starts_with(message, 'FATAL'))
)
SELECT spec_id, count(*) AS n_runs, min(wall) AS fastest_seconds, avg(wall) AS mean_seconds,
       max(wall) AS slowest_seconds
FROM runs JOIN finished USING (run_id)
WHERE spec_id IS NOT NULL AND wall IS NOT NULL
GROUP BY spec_id
