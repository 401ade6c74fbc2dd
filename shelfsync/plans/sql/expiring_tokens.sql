-- uses: dated_saves
SELECT shop_id, platform, save_id, expires_at,
    TIMESTAMP '2025-03-15 01:58:00' >= expires_at - INTERVAL 5 MINUTES AS expired,
    CASE WHEN NOT expired THEN 'use' WHEN refresh_token <> '' THEN 'refresh' ELSE 'unusable' END AS action
FROM dated_saves
QUALIFY row_number() OVER (PARTITION BY shop_id, platform ORDER BY saved_at DESC, save_id DESC) = 1
