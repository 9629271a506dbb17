SELECT run_id, line_no, (row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC))::INT AS from_end,
       make_timestamp(epoch_us(logged_at)) AS logged_at, message
FROM (SELECT DISTINCT * FROM log_lines)
QUALIFY from_end <= 10
