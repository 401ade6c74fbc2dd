WITH loads AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY shop_id, platform ORDER BY sent_at
            RANGE BETWEEN INTERVAL 59999999 MICROSECONDS PRECEDING AND CURRENT ROW
        ) AS calls
    FROM (SELECT DISTINCT * FROM api_requests)
)
SELECT shop_id, platform, count(*) AS requests, count(*) FILTER (http_status = 429) AS throttled,
    count(*) - count(http_status) AS timeouts, max(calls) AS peak_per_minute,
    first(sent_at ORDER BY calls DESC, sent_at) AS peak_at
FROM loads
GROUP BY ALL
