-- uses: checked_requests
WITH served AS (
    SELECT *, [regexp_replace(entry, '/$', '') FOR entry IN paths IF entry IS NOT NULL] AS entries
    FROM plot_requests JOIN checked_requests USING (request_id)
    WHERE status = 'ok'
)
SELECT request_id, run_id, recipe, run_path,
       if(out_name = 'std', split_part(run_path, '.', 1) || '.pdf', nullif(out_name, '')) AS out_file,
       coalesce(do_compare, false) AND len(entries) >= 2 AS overlaid
FROM served
JOIN (SELECT *, folder || '/' || dir_name AS run_path FROM runs)
  ON CASE WHEN list_contains(string_split(entries[1], '.'), 'uda') THEN list_contains(entries, run_path)
          ELSE folder = entries[1] AND list_contains(string_split(dir_name, '.'), 'uda') END
