-- uses: order_calls
WITH asked AS (
    SELECT shop_id, asked_status, time_from::HUGEINT AS low, time_to::HUGEINT AS high, more
    FROM order_calls WHERE time_from <= time_to
), seconds AS (
    SELECT DISTINCT shop_id, asked_status, unnest([low - 1, low, high, high + 1]) AS point FROM asked
), judged AS (
    SELECT s.shop_id, s.asked_status, point, count(low) > 0 AND count(*) FILTER (NOT more) = 0 AS is_open
    FROM seconds s LEFT JOIN asked a
        ON (s.shop_id, s.asked_status) = (a.shop_id, a.asked_status) AND point BETWEEN low AND high
    GROUP BY ALL
), gaps AS (
    SELECT shop_id, asked_status, min(point)::BIGINT AS gap_from, max(point)::BIGINT AS gap_to
    FROM (SELECT *, count_if(NOT is_open) OVER (PARTITION BY shop_id, asked_status ORDER BY point) AS gap FROM judged)
    WHERE is_open GROUP BY shop_id, asked_status, gap
)
SELECT shop_id, asked_status, gap_from, gap_to,
    count(*) FILTER (more IS NULL) AS failed_calls, count(*) FILTER (more) AS cut_calls
FROM gaps JOIN asked USING (shop_id, asked_status) WHERE low <= gap_to AND high >= gap_from GROUP BY ALL
