-- uses: listing_lines
SELECT run_id, var_name, var_class, var_type, var_name IN ('p.x', 'p.porepressure', 'p.stress') AS has_columns
FROM (
    SELECT *,
           unnest(regexp_extract(line, '([pg]\..+): (Particle|NC)Variable<(.*)>', ['var_name', 'var_class', 'var_type']))
    FROM listing_lines
    WHERE kind = 'variables'
)
WHERE var_name <> ''
QUALIFY row_number() OVER (PARTITION BY run_id, var_name ORDER BY listed_at DESC, listing_id DESC, line_no DESC) = 1
