-- uses: midline_history
SELECT run_id, sim_time, particle_id, x0, x, y - y0 AS deflection
FROM midline_history
SEMI JOIN (
    SELECT run_id, wanted_time, min(sim_time) AS sim_time
    FROM timesteps JOIN unnest([0, 0.05, 0.13, 0.6, 1.2]::DOUBLE[]) AS w(wanted_time) ON sim_time >= wanted_time
    GROUP BY ALL
) USING (run_id, sim_time)
WHERE sim_time >= 0.02
