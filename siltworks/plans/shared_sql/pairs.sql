-- Each particle that has both a position and a pressure.
SELECT *
FROM (SELECT DISTINCT * FROM positions)
JOIN (SELECT DISTINCT * FROM pressures) USING (run_id, sim_time, patch, matl, particle_id)
