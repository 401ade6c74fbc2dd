-- uses: trade_codes
SELECT gtin, count(*) FILTER (store_id = 'shopee') AS shopee_listings,
    count(*) FILTER (store_id = 'redmart') AS redmart_listings,
    count(*) FILTER (store_id = 'lazada') AS lazada_listings,
    sum(stock)::BIGINT AS total_stock, count(DISTINCT product_name) AS names
FROM products JOIN trade_codes USING (barcode)
WHERE gtin IS NOT NULL AND platform_id <> 'None'
GROUP BY gtin
HAVING count(DISTINCT store_id) > 1
