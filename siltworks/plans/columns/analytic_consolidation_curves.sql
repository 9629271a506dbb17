-- uses: wanted_times, drainage_modes
WITH listed AS (
    SELECT DISTINCT request_id, wanted_time AS time_factor FROM wanted_times WHERE wanted_time >= 0
), factors AS (
    SELECT * FROM listed
    UNION ALL SELECT request_id, 10 ^ (-5 + 6 * unnest(range(40)) / 39) FROM plot_requests ANTI JOIN listed USING (request_id)
), numbered AS (
    SELECT request_id, time_factor, row_number() OVER (PARTITION BY request_id ORDER BY time_factor) - 1 AS time_no
    FROM factors JOIN plot_requests USING (request_id)
    WHERE recipe IN ('consolidation', 'consolidation_time')
)
SELECT request_id, time_no::INT AS time_no, depth_no::INT AS depth_no, time_factor, depth_no / 40 AS depth,
       sum(if(depth_no = 40, 0, amplitude * cos(wave * depth_no / 40) * exp(-wave * wave * time_factor))) AS pressure_norm
FROM numbered, range(41) AS d(depth_no), drainage_modes
GROUP BY ALL
