-- uses: marked_lines
WITH steps AS (
    SELECT run_id, line_no, marks[-1] AS t, coalesce(t < lag(t) OVER (PARTITION BY run_id ORDER BY line_no), true) AS opens
    FROM marked_lines
    WHERE len(marks) > 0
), segments AS (
    SELECT run_id, segment_no, min(line_no) AS first_line, max(line_no) AS last_line,
           arg_min(t, line_no) AS start_time, arg_max(t, line_no) AS end_time, count(*) AS n_lines
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY line_no) AS segment_no FROM steps)
    GROUP BY ALL
)
SELECT *, lag(end_time) OVER (PARTITION BY run_id ORDER BY segment_no) - start_time AS time_lost
FROM segments
