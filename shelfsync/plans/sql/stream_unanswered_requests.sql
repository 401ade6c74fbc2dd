SELECT DISTINCT request_id, run_id, feed, page_no, sent_at, http_status
FROM api_requests r
WHERE NOT EXISTS (
    FROM api_pages p
    WHERE p.run_id = r.run_id AND p.feed = r.feed AND p.page_no = r.page_no
        AND p.landed_at BETWEEN r.sent_at AND r.sent_at + INTERVAL 1 HOUR
)
