-- uses: pairs
SELECT run_id, sim_time, particle_id, patch, matl, x, y, z, pore_pressure
FROM pairs
JOIN runs USING (run_id)
SEMI JOIN (
    SELECT run_id, wanted_time, min(sim_time) AS sim_time
    FROM timesteps JOIN unnest([0, 0.06, 0.14, 0.3, 0.6, 1.2]::DOUBLE[]) AS w(wanted_time) ON sim_time >= wanted_time
    GROUP BY ALL
) USING (run_id, sim_time)
WHERE setup = 'beam' AND isfinite(x) AND isfinite(y) AND isfinite(pore_pressure)
QUALIFY sim_time > min(sim_time) OVER (PARTITION BY run_id)
