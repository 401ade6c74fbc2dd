WITH past AS (
    SELECT *, max(run_id) FILTER (status = 'success') OVER (PARTITION BY shop_id, platform) AS success_id
    FROM sync_runs WHERE started_at <= TIMESTAMP '2025-03-15'
)
SELECT shop_id, platform, count(run_id) AS runs, max(started_at) FILTER (run_id = success_id) AS last_success_at,
    count(run_id) FILTER (success_id IS NULL OR run_id > success_id) AS failures_since,
    coalesce(last_success_at < TIMESTAMP '2025-03-14', true) AS stale
FROM shop_accounts LEFT JOIN past USING (shop_id, platform)
GROUP BY shop_id, platform
