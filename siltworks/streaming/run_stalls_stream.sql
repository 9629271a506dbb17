SELECT run_id, lag(moment) OVER (PARTITION BY run_id ORDER BY moment) AS silent_from, moment AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT run_id, make_timestamp(epoch_us(logged_at)) AS moment FROM log_lines WHERE logged_at IS NOT NULL)
QUALIFY silent_seconds > 1800
