-- uses: latest_token_state
WITH issued AS (
    SELECT shop_id, platform, min(s.saved_at) AS issued_at
    FROM latest_token_state JOIN token_saves s USING (shop_id, platform, refresh_token)
    WHERE refresh_token <> '' GROUP BY ALL
)
SELECT shop_id, platform,
    CASE
        WHEN issued_at IS NULL THEN 'missing'
        WHEN issued_at + INTERVAL 30 DAYS <= TIMESTAMP '2025-03-15' THEN 'expired'
        WHEN issued_at + INTERVAL 30 DAYS <= TIMESTAMP '2025-03-22' THEN 'expiring'
    END AS alert,
    issued_at, issued_at + INTERVAL 30 DAYS AS expires_at
FROM shop_accounts LEFT JOIN issued USING (shop_id, platform)
WHERE alert IS NOT NULL
