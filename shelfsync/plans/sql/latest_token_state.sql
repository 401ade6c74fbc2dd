SELECT shop_id, platform, platform || '_oauth_tokens' AS state_key, save_id, saved_at,
    access_token, refresh_token, token_expiry, count(DISTINCT save_id) OVER (PARTITION BY shop_id, platform) AS saves
FROM token_saves
QUALIFY row_number() OVER (PARTITION BY shop_id, platform ORDER BY saved_at DESC, save_id DESC) = 1
