-- uses: dump_records
SELECT run_id, sim_time, particle_id, patch, matl, readings[1] AS x, readings[2] AS y, readings[3] AS z, dump_id
FROM dump_records
WHERE var_name = 'p.x'
QUALIFY row_number() OVER (
    PARTITION BY run_id, sim_time, particle_id ORDER BY extracted_at DESC, dump_id DESC, line_no DESC
) = 1
