SELECT DISTINCT run_id, feed, page_no, shop_id, platform, fetched_at::DATE AS fetch_date, page_offset, fetched_at,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM api_pages
