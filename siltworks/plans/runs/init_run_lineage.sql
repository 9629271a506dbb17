WITH RECURSIVE ended AS (
    SELECT run_id, 'ok' AS status, run_id AS root_run_id, 0 AS hops FROM runs WHERE coalesce(init_run_id, run_id) = run_id
    UNION ALL
    SELECT run_id, 'dangling', NULL, NULL FROM runs WHERE init_run_id NOT IN (SELECT run_id FROM runs)
), descendants AS (
    SELECT * FROM ended
    UNION ALL
    SELECT r.run_id, d.status, d.root_run_id, d.hops + 1
    FROM descendants d JOIN runs r ON r.init_run_id = d.run_id AND r.run_id <> d.run_id
)
SELECT run_id, coalesce(status, 'cycle') AS status, root_run_id, hops
FROM runs LEFT JOIN descendants USING (run_id)
