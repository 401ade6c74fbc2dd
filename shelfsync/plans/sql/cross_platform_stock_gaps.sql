-- uses: shop_listings
WITH sole AS (
    SELECT *, trim(barcode, ' ') AS code FROM shop_listings WHERE trim(barcode, ' ') <> ''
    QUALIFY count(*) OVER (PARTITION BY shop_id, store_id, code) = 1
)
SELECT shop_id, code, s.platform_id AS shopee_id, l.platform_id AS lazada_id,
    s.stock AS shopee_stock, l.stock AS lazada_stock, s.stock - l.stock AS gap
FROM sole s JOIN sole l USING (shop_id, code)
WHERE s.store_id = 'shopee' AND l.store_id = 'lazada' AND s.stock <> l.stock
