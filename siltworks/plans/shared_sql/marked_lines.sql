-- The distinct log lines with the time marks in each.
SELECT DISTINCT *,
       [try_cast(mark AS DOUBLE) FOR mark IN regexp_extract_all(message, 'Time=((0|[1-9]\d*)(\.\d+)?([eE][+-]?\d*)?)', 1)
        IF regexp_matches(mark, '\d$') AND isfinite(try_cast(mark AS DOUBLE))] AS marks
FROM log_lines
