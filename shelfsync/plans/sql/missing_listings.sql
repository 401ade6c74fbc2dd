-- uses: shop_listings, trade_codes
WITH goods AS (
    SELECT shop_id, gtin, list(DISTINCT store_id ORDER BY store_id) AS listed_on
    FROM shop_listings JOIN trade_codes USING (barcode)
    WHERE gtin IS NOT NULL GROUP BY ALL
)
SELECT shop_id, gtin, platform AS missing_on, listed_on
FROM goods JOIN shop_accounts USING (shop_id)
WHERE NOT list_contains(listed_on, platform)
