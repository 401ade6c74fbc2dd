WITH minutes AS (
    SELECT *, unnest(range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-15', INTERVAL 1 MINUTE)) AS tick_at
    FROM sync_schedules
), ticks AS (
    SELECT *, timezone(time_zone, timezone('UTC', tick_at)) AS clock
    FROM minutes
    WHERE minute(clock) = split_part(cron, ' ', 1)::INT
        AND hour(clock) = coalesce(try_cast(split_part(cron, ' ', 2) AS INT), hour(clock))
)
SELECT a.shop_id, a.platform, tick_at, a.schedule_name, count(run_id) AS runs,
    if(runs = 0, 'not_run', 'not_successful') AS problem
FROM shop_accounts a
JOIN ticks t ON t.schedule_name = a.schedule_name AND coalesce(t.platform, a.platform) = a.platform
LEFT JOIN sync_runs r ON r.shop_id = a.shop_id AND r.platform = a.platform AND r.schedule_name = a.schedule_name
    AND started_at >= tick_at AND started_at < tick_at + INTERVAL 1 HOUR
WHERE coalesce(tick_at >= enabled_at, true) AND coalesce(tick_at < disabled_at, true)
GROUP BY a.shop_id, a.platform, tick_at, a.schedule_name
HAVING count(*) FILTER (status = 'success') = 0
