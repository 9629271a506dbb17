-- The tokens of each request's time list that are numbers.
SELECT request_id, token_no::INT AS token_no, try_cast(token AS DOUBLE) AS wanted_time
FROM plot_requests, unnest(regexp_extract_all(time_list, '[^ \t\r\n]+')) WITH ORDINALITY AS t(token, token_no)
WHERE regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(wanted_time)
