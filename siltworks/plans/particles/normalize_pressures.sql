-- uses: finite_pressures
SELECT run_id, sim_time, particle_id, (pore_pressure - lo) / nullif(hi - lo, 0) AS plain,
       (hi - pore_pressure) / nullif(hi - lo, 0) AS flipped, plain + 1 AS shifted
FROM finite_pressures
JOIN (SELECT run_id, min(pore_pressure) AS lo, max(pore_pressure) AS hi FROM finite_pressures GROUP BY ALL)
USING (run_id)
