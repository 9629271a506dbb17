-- The verdict on each request.
SELECT request_id,
       CASE WHEN coalesce(recipe, '') NOT IN
                 ('consolidation', 'consolidation_time', 'porepressure_momentum', 'beam.deflection', 'beam.contour')
                 THEN 'bad_recipe'
            WHEN coalesce(list_count(paths), 0) = 0 THEN 'no_paths'
            WHEN n_unknown > 0 THEN 'bad_path'
            ELSE 'ok' END AS status,
       coalesce(n_unknown, 0) AS n_unknown, first_unknown
FROM plot_requests
LEFT JOIN (
    SELECT request_id, count(DISTINCT entry) AS n_unknown, arg_min(entry, place) AS first_unknown
    FROM plot_requests, unnest(paths) WITH ORDINALITY AS e(entry, place)
    WHERE entry IS NOT NULL
      AND regexp_replace(entry, '/$', '') NOT IN (SELECT unnest([folder, folder || '/' || dir_name]) FROM runs)
    GROUP BY ALL
) USING (request_id)
