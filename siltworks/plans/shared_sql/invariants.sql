-- Mean and deviatoric stress of each distinct, wholly finite stress row.
SELECT DISTINCT run_id, sim_time, patch, matl, particle_id, -(sigma11 + sigma22 + sigma33) / 3 AS p_mean,
       sqrt(1.5 * ((sigma11 + p_mean) ^ 2 + sigma12 ^ 2 + sigma13 ^ 2
                 + sigma21 ^ 2 + (sigma22 + p_mean) ^ 2 + sigma23 ^ 2
                 + sigma31 ^ 2 + sigma32 ^ 2 + (sigma33 + p_mean) ^ 2)) AS q_dev
FROM stresses
WHERE isfinite(COLUMNS('sigma'))
