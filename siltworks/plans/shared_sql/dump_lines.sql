-- The lines of the extracted files.
SELECT dump_id, run_id, var_name, timestep, extracted_at, line_no::INT AS line_no,
       regexp_replace(piece, '\r$', '') AS line
FROM (
    SELECT * EXCLUDE (pieces), len(pieces) AS n, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT * EXCLUDE (body), string_split(body, chr(10)) AS pieces FROM dumps)
)
WHERE line_no < n OR piece <> ''
