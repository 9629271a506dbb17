-- uses: sensor_particles
SELECT gauge_id, run_id, particle_id, x0 AS x, y0 AS y, z0 AS z, sqrt(squared_distance) AS distance
FROM sensor_particles
