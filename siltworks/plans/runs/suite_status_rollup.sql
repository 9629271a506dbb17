WITH states AS (
    SELECT folder, run_id, coalesce(epoch_us(max(logged_at)) - epoch_us(min(logged_at)), 0) / 1e6 AS wall,
           CASE WHEN count(line_no) = 0 THEN 'silent' WHEN bool_or(starts_with(message, 'FATAL')) THEN 'crashed'
                WHEN bool_or(message = 'Run complete') THEN 'finished' ELSE 'open' END AS state
    FROM runs LEFT JOIN log_lines USING (run_id)
    WHERE list_contains(string_split(dir_name, '.'), 'uda')
    GROUP BY folder, run_id
)
SELECT folder, count(*) AS n_runs, count(*) FILTER (state = 'finished') AS n_finished,
       count(*) FILTER (state = 'crashed') AS n_crashed, count(*) FILTER (state = 'open') AS n_open,
       count(*) FILTER (state = 'silent') AS n_silent, sum(wall) AS wall_seconds,
       coalesce(sum(wall) FILTER (state = 'crashed'), 0) AS wasted_seconds,
       first(run_id ORDER BY wall DESC, run_id) AS slowest_run_id
FROM states
GROUP BY folder
