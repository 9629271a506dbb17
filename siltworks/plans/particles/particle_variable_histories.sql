-- uses: dump_records
WITH winners AS (
    SELECT * FROM (
        SELECT run_id, particle_id, var_name, sim_time, readings, extracted_at, dump_id, line_no FROM dump_records
        UNION ALL BY NAME
        SELECT run_id, particle_id, 'p.x' AS var_name, sim_time, [x, y, z] AS readings FROM positions
        UNION ALL BY NAME
        SELECT run_id, particle_id, 'p.porepressure' AS var_name, sim_time, [pore_pressure] AS readings FROM pressures
        UNION ALL BY NAME
        SELECT run_id, particle_id, 'p.stress' AS var_name, sim_time,
               [sigma11, sigma12, sigma13, sigma21, sigma22, sigma23, sigma31, sigma32, sigma33] AS readings
        FROM stresses
    )
    QUALIFY row_number() OVER (
        PARTITION BY run_id, particle_id, var_name, sim_time
        ORDER BY extracted_at DESC NULLS LAST, dump_id DESC, line_no DESC
    ) = 1
)
SELECT run_id, particle_id, var_name,
       CASE var_name WHEN 'p.x' THEN ['x', 'y', 'z'][place]
                     WHEN 'p.stress' THEN 'sigma' || ((place + 2) // 3) || ((place - 1) % 3 + 1)
                     ELSE var_name END AS component,
       sim_time, row_number() OVER (PARTITION BY run_id, particle_id, var_name, place ORDER BY sim_time) AS point_no,
       reading, dump_id
FROM (SELECT *, unnest(readings) AS reading, generate_subscripts(readings, 1) AS place FROM winners)
