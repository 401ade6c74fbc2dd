-- Parsed pages with their place in the chain of their run and feed.
-- uses: parsed_pages
WITH stopping AS (
    SELECT *,
        CASE feed
            WHEN 'shopee_detail' THEN false
            WHEN 'shopee_list' THEN NOT (verdict = 'ok' AND has_next_page)
            ELSE verdict IN ('error', 'malformed')
        END AS stops
    FROM parsed_pages
)
SELECT *,
    NOT coalesce(bool_or(stops) OVER (
        PARTITION BY run_id, feed ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS reached,
    reached AND verdict = 'ok' AS accepted
FROM stopping
