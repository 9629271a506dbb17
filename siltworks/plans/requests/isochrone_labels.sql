-- uses: wanted_times
SELECT request_id, (row_number() OVER backward)::INT AS slot, wanted_time, '$T = ' || wanted_time || '$' AS label
FROM wanted_times JOIN plot_requests USING (request_id)
WHERE recipe = 'consolidation'
WINDOW backward AS (PARTITION BY request_id ORDER BY token_no DESC)
QUALIFY min(wanted_time) OVER backward >= 0.02
