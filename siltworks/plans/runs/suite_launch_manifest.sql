SELECT spec_id, folder, (row_number() OVER (PARTITION BY folder ORDER BY file_name, spec_id))::INT AS launch_no,
       folder || '/' || file_name AS input_path, regexp_replace(input_path, '\.ups$', '.log') AS log_path,
       (SELECT count(*) FROM runs WHERE runs.spec_id = specs.spec_id) AS n_runs
FROM specs
WHERE ends_with(file_name, '.ups')
