-- Where the particles of each run started, as far as x and y are finite.
SELECT DISTINCT r.run_id, r.setup, p.particle_id, p.x AS x0, p.y AS y0, p.z AS z0
FROM runs r
JOIN positions p ON p.run_id = coalesce(r.init_run_id, r.run_id)
WHERE p.sim_time = (SELECT min(t.sim_time) FROM timesteps t WHERE t.run_id = p.run_id)
  AND isfinite(p.x) AND isfinite(p.y)
