-- uses: named_runs, wanted_times, numbered_snapshots
WITH candidates AS (
    SELECT *, CASE WHEN n_samples IS NOT NULL THEN 'samples' WHEN every_n IS NOT NULL THEN 'every'
                   WHEN time_list IS NOT NULL THEN 'times' END AS selector
    FROM plot_requests JOIN named_runs USING (request_id) JOIN numbered_snapshots USING (run_id)
)
SELECT request_id, run_id, snapshot_no, selector, timestep, sim_time
FROM candidates
WHERE CASE WHEN selector = 'samples' AND n_samples BETWEEN 1 AND n THEN snapshot_no % (n // n_samples) = 0
           WHEN selector = 'every' AND every_n >= 1 THEN snapshot_no % every_n = 0 OR snapshot_no = n - 1 END
UNION
SELECT request_id, run_id, snapshot_no, selector, timestep, sim_time
FROM candidates JOIN wanted_times USING (request_id)
WHERE selector = 'times' AND sim_time >= wanted_time
QUALIFY snapshot_no = min(snapshot_no) OVER (PARTITION BY request_id, run_id, token_no)
