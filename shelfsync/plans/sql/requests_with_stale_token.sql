-- uses: dated_saves
SELECT request_id, r.shop_id, r.platform, sent_at, save_id, expires_at,
    CASE
        WHEN save_id IS NULL THEN 'no_token'
        WHEN expires_at IS NULL THEN 'unknown_expiry'
        WHEN sent_at >= expires_at - INTERVAL 5 MINUTES THEN 'expired'
    END AS problem
FROM api_requests r
LEFT JOIN dated_saves s ON s.shop_id = r.shop_id AND s.platform = r.platform AND saved_at <= sent_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, save_id DESC) = 1 AND problem IS NOT NULL
