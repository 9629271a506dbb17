-- uses: dump_lines
WITH numbered AS (
    SELECT run_id, var_name, line,
           row_number() OVER (PARTITION BY run_id, var_name ORDER BY timestep, dump_id, line_no) AS place
    FROM dump_lines
)
SELECT run_id, place AS line_no, concat(l.line, chr(9), r.line) AS pasted
FROM (SELECT * FROM numbered WHERE var_name = 'p.porepressure') l
FULL JOIN (SELECT * FROM numbered WHERE var_name = 'p.x') r USING (run_id, place)
WHERE regexp_matches(pasted, '^[0-9]')
