WITH RECURSIVE climbs AS (
    SELECT run_id, status, run_id AS root_run_id, retry_of, 0::BIGINT AS retry_no FROM sync_runs
    UNION ALL
    SELECT c.run_id, c.status, p.run_id, p.retry_of, retry_no + 1
    FROM climbs c JOIN sync_runs p ON p.run_id = c.retry_of AND p.run_id < c.root_run_id
)
SELECT run_id, root_run_id, retry_no, retry_no > 3 AS over_limit, count(*) OVER same_root AS chain_runs,
    bool_or(status IS NOT DISTINCT FROM 'success') OVER same_root AS chain_succeeded
FROM (FROM climbs QUALIFY retry_no = max(retry_no) OVER (PARTITION BY run_id))
WINDOW same_root AS (PARTITION BY root_run_id)
