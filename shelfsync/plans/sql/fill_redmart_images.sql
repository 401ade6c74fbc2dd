-- uses: trade_codes
WITH coded AS (FROM products LEFT JOIN trade_codes USING (barcode))
SELECT r.platform_id, r.gtin, d.image_url, d.store_id AS donor_store_id, d.platform_id AS donor_platform_id,
    count(d.store_id) OVER (PARTITION BY r.platform_id) AS donors
FROM coded r
LEFT JOIN (FROM coded WHERE store_id <> 'redmart' AND platform_id <> 'None' AND image_url <> '') d ON d.gtin = r.gtin
WHERE r.store_id = 'redmart'
QUALIFY row_number() OVER (PARTITION BY r.platform_id ORDER BY d.store_id, d.platform_id) = 1
