SELECT run_id, sim_time,
       count(*) FILTER (a.patch = b.patch AND a.matl = b.matl) AS n_paired,
       count(*) FILTER (a.patch <> b.patch OR a.matl <> b.matl) AS n_conflicting,
       count(*) FILTER (b.copies IS NULL) AS n_position_only,
       count(*) FILTER (a.copies IS NULL) AS n_pressure_only,
       sum(coalesce(a.copies - 1, 0) + coalesce(b.copies - 1, 0))::BIGINT AS n_repeats
FROM (SELECT *, count(*) AS copies FROM positions GROUP BY ALL) a
FULL JOIN (SELECT *, count(*) AS copies FROM pressures GROUP BY ALL) b USING (run_id, sim_time, particle_id)
GROUP BY run_id, sim_time
