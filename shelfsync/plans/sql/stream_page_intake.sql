SELECT DISTINCT run_id, feed, page_no, shop_id, fetched_at, landed_at, strlen(body) AS body_bytes,
    landed_at > fetched_at + INTERVAL 1 HOUR AS late
FROM api_pages
