-- Each request with each run whose path it lists.
SELECT DISTINCT request_id, run_id
FROM (SELECT request_id, unnest(paths) AS entry FROM plot_requests)
JOIN runs ON regexp_replace(entry, '/$', '') = folder || '/' || dir_name
