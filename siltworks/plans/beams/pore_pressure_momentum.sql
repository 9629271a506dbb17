-- uses: section_points
WITH chosen AS (
    SELECT run_id, wanted_time, min(sim_time) AS sim_time
    FROM timesteps JOIN unnest([0.05, 0.13, 0.2, 0.3, 0.6]::DOUBLE[]) AS w(wanted_time) ON sim_time >= wanted_time
    GROUP BY ALL
), moments AS (
    SELECT run_id, sim_time, x0, false AS is_boundary,
           -coalesce(sum((a1 * lower_pressure + a2 * pore_pressure) / 2 * (a2 - a1)), 0) * 0.1 / 2250 AS momentum
    FROM (SELECT *, lower_y0 + 0.15 AS a1, y0 + 0.15 AS a2 FROM section_points)
    SEMI JOIN chosen USING (run_id, sim_time)
    GROUP BY run_id, sim_time, x0, section_size
    HAVING count(*) = section_size
)
SELECT * FROM moments
UNION SELECT run_id, sim_time, unnest([0, 1]), true, 0 FROM moments
