-- uses: pairs, column_snapshots
SELECT DISTINCT run_id, sim_time, y, pore_pressure, pore_pressure / -10000 AS pressure_norm, y + 1 AS depth_norm
FROM pairs JOIN column_snapshots USING (run_id, sim_time)
WHERE isfinite(y) AND isfinite(pore_pressure)
