WITH finished AS (FROM sync_runs WHERE ended_at > started_at)
SELECT a.run_id, a.shop_id, a.platform, count(*) AS overlap_count,
    count(*) FILTER (a.platform = b.platform) AS same_platform_count, min(b.run_id) AS first_other_run_id
FROM finished a
JOIN finished b ON a.shop_id = b.shop_id AND a.run_id <> b.run_id
    AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
