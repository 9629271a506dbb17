SELECT run_id, sim_time, count(*) AS n_particles, count(p) AS n_finite, min(p) AS min_pressure,
       max(p) AS max_pressure, avg(p) AS mean_pressure, median(p) AS median_pressure,
       '$T = ' || regexp_replace(printf('%.3f', abs(sim_time)), '0?0$', '') || '$' AS label
FROM (SELECT DISTINCT *, CASE WHEN isfinite(pore_pressure) THEN pore_pressure END AS p FROM pressures)
GROUP BY run_id, sim_time
