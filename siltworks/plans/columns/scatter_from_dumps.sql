-- uses: dump_records
SELECT DISTINCT run_id, sim_time, place.readings[2] AS y, water.readings[1] AS pore_pressure,
       pore_pressure / -10000 AS pressure_norm
FROM dump_records place
JOIN dump_records water USING (run_id, sim_time, patch, matl, particle_id)
WHERE place.var_name = 'p.x' AND water.var_name = 'p.porepressure' AND isfinite(y) AND isfinite(pore_pressure)
