-- uses: dump_records
SELECT dump_id, line_no,
       unnest(CASE var_name
           WHEN 'p.x' THEN ['x', 'y', 'z']
           WHEN 'p.stress' THEN ['sigma' || suffix FOR suffix IN [11, 12, 13, 21, 22, 23, 31, 32, 33]]
           ELSE [var_name] END) AS component,
       run_id, var_name, timestep, sim_time, patch, matl, particle_id, unnest(readings) AS reading
FROM dump_records
