-- The lines of the extracted files that are records, typed.
-- uses: dump_lines
SELECT dump_id, run_id, var_name, timestep, extracted_at, line_no,
       try_cast(fields[1] AS DOUBLE) AS sim_time, try_cast(fields[2] AS INT) AS patch,
       try_cast(fields[3] AS INT) AS matl, try_cast(fields[4] AS BIGINT) AS particle_id,
       [try_cast(ltrim(field, '+') AS DOUBLE) FOR field IN fields[5:]] AS readings
FROM (
    SELECT *, regexp_extract_all(line, '[^ \t\r\n]+') AS fields,
           [regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(field AS DOUBLE))
            OR regexp_full_match(field, '[+-]?(nan|inf)') FOR field IN fields] AS is_value
    FROM dump_lines
    WHERE line_no > 2
)
WHERE len(fields) = CASE var_name WHEN 'p.x' THEN 7 WHEN 'p.stress' THEN 13 ELSE 5 END
  AND len(list_filter(is_value, lambda ok: ok)) = len(fields)
  AND list_bool_and([regexp_full_match(field, '[+-]?\d+') FOR field IN fields[2:4]])
  AND isfinite(sim_time) AND patch IS NOT NULL AND matl IS NOT NULL AND particle_id IS NOT NULL
