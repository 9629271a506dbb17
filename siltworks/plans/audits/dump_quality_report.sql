-- uses: dump_records
SELECT dump_id, run_id, var_name, coalesce(r.n, 0) AS n_records, coalesce(l.n, 0) - n_records AS n_rejected,
       coalesce(r.non_finite, 0) AS n_non_finite, coalesce(r.n - r.states, 0) AS n_repeated,
       CASE WHEN body IS NULL THEN 'failed' WHEN n_rejected > 0 THEN 'damaged'
            WHEN n_records = 0 THEN 'empty' ELSE 'ok' END AS status
FROM dumps
LEFT JOIN (
    SELECT dump_id, count(*) AS n FROM dump_lines WHERE line_no > 2 AND regexp_matches(line, '[^ \t\r\n]') GROUP BY ALL
) l USING (dump_id)
LEFT JOIN (
    SELECT dump_id, count(*) AS n, count(DISTINCT (sim_time, particle_id)) AS states,
           count(*) FILTER (list_bool_or([NOT isfinite(reading) FOR reading IN readings])) AS non_finite
    FROM dump_records
    GROUP BY dump_id
) r USING (dump_id)
