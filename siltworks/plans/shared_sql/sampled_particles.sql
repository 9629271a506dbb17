-- Of one particle per starting height of an oedometer, in id order, the middle one and the last.
SELECT run_id, particle_id, printf('%.6f', y)::DOUBLE AS depth, count(*) OVER (PARTITION BY run_id) AS n
FROM (
    SELECT run_id, y, min(particle_id) AS particle_id
    FROM positions
    JOIN (SELECT run_id, min(sim_time) AS sim_time FROM timesteps GROUP BY ALL) USING (run_id, sim_time)
    JOIN runs USING (run_id)
    WHERE setup = 'oedometer' AND isfinite(y)
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY particle_id) - 1 IN (n // 2, n - 1)
