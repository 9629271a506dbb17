-- uses: pairs
SELECT run_id, sim_time, particle_id, patch, matl, x, y, z, pore_pressure, s.run_id IS NOT NULL AS has_stress,
       sigma11, sigma12, sigma13, sigma21, sigma22, sigma23, sigma31, sigma32, sigma33
FROM pairs
LEFT JOIN (SELECT DISTINCT * FROM stresses) s USING (run_id, sim_time, patch, matl, particle_id)
