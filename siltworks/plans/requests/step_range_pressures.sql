-- uses: named_runs, numbered_snapshots, finite_pressures
WITH in_range AS (
    SELECT request_id, run_id, sim_time, count(*) AS snapshots
    FROM plot_requests JOIN named_runs USING (request_id) JOIN numbered_snapshots USING (run_id)
    WHERE coalesce(snapshot_no BETWEEN list_min(step_range) AND list_max(step_range), true)
    GROUP BY ALL
), per_time AS (
    SELECT run_id, sim_time, count(*) AS readings, min(pore_pressure) AS low, max(pore_pressure) AS high
    FROM finite_pressures
    GROUP BY ALL
)
SELECT request_id, run_id, coalesce(sum(snapshots), 0)::BIGINT AS n_snapshots,
       coalesce(sum(readings), 0)::BIGINT AS n_readings, min(low) AS min_pressure, max(high) AS max_pressure
FROM named_runs LEFT JOIN in_range USING (request_id, run_id) LEFT JOIN per_time USING (run_id, sim_time)
GROUP BY ALL
