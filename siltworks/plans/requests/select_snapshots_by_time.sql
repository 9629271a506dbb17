-- uses: named_runs, wanted_times, numbered_snapshots
SELECT request_id, run_id, token_no, wanted_time, count(*) FILTER (s.sim_time < wanted_time) AS snapshot_no,
       arg_min(s.timestep, s.snapshot_no) FILTER (s.sim_time >= wanted_time) AS timestep,
       min(s.sim_time) FILTER (s.sim_time >= wanted_time) AS sim_time
FROM named_runs JOIN wanted_times USING (request_id) LEFT JOIN numbered_snapshots s USING (run_id)
GROUP BY ALL
