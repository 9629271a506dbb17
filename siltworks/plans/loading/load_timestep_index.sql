-- uses: listing_lines
WITH matches AS (
    SELECT *, try_cast(regexp_extract(line, '(\d+): (.*)', 1) AS INT) AS timestep,
           trim(regexp_extract(line, '(\d+): (.*)', 2), E' \t\r\n') AS time_text
    FROM listing_lines
    WHERE kind = 'timesteps'
), winners AS (
    SELECT run_id, timestep, try_cast(time_text AS DOUBLE) AS listed_time
    FROM matches
    WHERE timestep IS NOT NULL AND isfinite(listed_time)
      AND regexp_full_match(time_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    QUALIFY row_number() OVER (PARTITION BY run_id, timestep ORDER BY listed_at DESC, listing_id DESC, line_no DESC) = 1
)
SELECT run_id, timestep, coalesce(listed_time, stored_time) AS sim_time,
       row_number() OVER (PARTITION BY run_id ORDER BY sim_time, timestep) - 1 AS snapshot_no,
       CASE WHEN stored_time IS NULL THEN 'inserted' WHEN listed_time <> stored_time THEN 'updated'
            ELSE 'kept' END AS origin
FROM (SELECT DISTINCT run_id, timestep, sim_time AS stored_time FROM timesteps)
FULL JOIN winners USING (run_id, timestep)
