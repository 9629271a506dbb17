-- uses: numbered_snapshots, dump_records
WITH rejected AS (
    SELECT dump_id FROM dump_lines ANTI JOIN dump_records USING (dump_id, line_no)
    WHERE line_no > 2 AND regexp_matches(line, '[^ \t\r\n]')
),
due AS (
    SELECT * FROM (
        SELECT *, 'p.x' AS var_name FROM numbered_snapshots ANTI JOIN positions USING (run_id, sim_time)
        UNION ALL
        SELECT *, 'p.porepressure' FROM numbered_snapshots ANTI JOIN pressures USING (run_id, sim_time)
    )
    ANTI JOIN (SELECT * FROM dump_records ANTI JOIN rejected USING (dump_id)) USING (run_id, timestep, var_name)
),
marked AS (
    SELECT *, snapshot_no - 1 IS DISTINCT FROM lag(snapshot_no) OVER along AS opens_range
    FROM due
    WINDOW along AS (PARTITION BY run_id, var_name ORDER BY snapshot_no)
),
ranged AS (
    SELECT *, count(*) FILTER (opens_range) OVER (PARTITION BY run_id, var_name ORDER BY snapshot_no) AS range_no
    FROM marked
)
SELECT run_id, var_name, min(snapshot_no) AS first_snapshot_no, max(snapshot_no) AS last_snapshot_no,
       min(sim_time) AS first_time, max(sim_time) AS last_time
FROM ranged
GROUP BY run_id, var_name, range_no
