-- uses: wanted_times, finite_pressures
WITH comparisons AS (
    SELECT DISTINCT request_id, base.run_id AS base_run_id, other.run_id AS other_run_id, wanted_time,
           (SELECT min(sim_time) FROM timesteps t WHERE t.run_id = base.run_id AND sim_time >= wanted_time) AS base_time,
           (SELECT min(sim_time) FROM timesteps t WHERE t.run_id = other.run_id AND sim_time >= wanted_time) AS other_time
    FROM plot_requests
    JOIN wanted_times USING (request_id)
    JOIN runs base ON regexp_replace(paths[1], '/$', '') = base.folder || '/' || base.dir_name
    JOIN runs other ON regexp_replace(paths[2], '/$', '') = other.folder || '/' || other.dir_name
    WHERE do_compare AND base.run_id <> other.run_id
)
SELECT c.*, count(*) AS n_matched, max(abs(b.pore_pressure - a.pore_pressure)) AS max_abs_diff,
       sqrt(avg((b.pore_pressure - a.pore_pressure) ^ 2)) AS rms_diff
FROM comparisons c
JOIN finite_pressures a ON a.run_id = base_run_id AND a.sim_time = base_time
JOIN finite_pressures b ON b.run_id = other_run_id AND b.sim_time = other_time AND b.particle_id = a.particle_id
GROUP BY ALL
