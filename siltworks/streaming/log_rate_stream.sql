-- uses: marked_lines
SELECT run_id, date_trunc('hour', make_timestamp(epoch_us(logged_at))) AS hour_start, count(*) AS n_lines,
       count(*) FILTER (starts_with(message, 'WARNING')) AS n_warnings,
       min(list_min(marks)) AS min_mark, max(list_max(marks)) AS max_mark
FROM marked_lines
WHERE logged_at IS NOT NULL
GROUP BY ALL
