-- uses: sensor_particles, finite_pressures
WITH measured AS (
    SELECT DISTINCT gauge_id, reading.at_time, reading.pressure FROM gauges, unnest(readings) AS r(reading)
), brackets AS (
    SELECT gauge_id, run_id, particle_id, at_time, pressure,
           max(sim_time) FILTER (sim_time <= at_time) AS t0,
           arg_max(pore_pressure, sim_time) FILTER (sim_time <= at_time) AS p0,
           min(sim_time) FILTER (sim_time >= at_time) AS t1,
           arg_min(pore_pressure, sim_time) FILTER (sim_time >= at_time) AS p1
    FROM sensor_particles JOIN finite_pressures USING (run_id, particle_id) JOIN measured USING (gauge_id)
    WHERE isfinite(at_time) AND isfinite(pressure)
    GROUP BY ALL
)
SELECT gauge_id, run_id, particle_id, count(*) AS n_readings, avg(miss) AS bias, sqrt(avg(miss ^ 2)) AS rmse
FROM (SELECT *, if(t0 = t1, p0, p0 + (p1 - p0) * (at_time - t0) / (t1 - t0)) - pressure AS miss FROM brackets)
WHERE miss IS NOT NULL
GROUP BY ALL
