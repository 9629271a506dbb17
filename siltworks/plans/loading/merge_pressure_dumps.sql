-- uses: dump_records
SELECT run_id, sim_time, particle_id, coalesce(w.patch, s.patch) AS patch, coalesce(w.matl, s.matl) AS matl,
       coalesce(w.readings[1], s.pore_pressure) AS pore_pressure,
       CASE WHEN s.patch IS NULL THEN 'inserted' WHEN w.patch IS NULL THEN 'kept' ELSE 'replaced' END AS origin
FROM (SELECT DISTINCT * FROM pressures) s
FULL JOIN (
    SELECT * FROM dump_records WHERE var_name = 'p.porepressure'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, sim_time, particle_id ORDER BY extracted_at DESC, dump_id DESC, line_no DESC
    ) = 1
) w USING (run_id, sim_time, particle_id)
