-- uses: shop_listings
SELECT shop_id, store_id, trim(regexp_replace(lower(product_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded_name,
    count(*) AS listings, list(platform_id ORDER BY platform_id) AS platform_ids, count(DISTINCT barcode) AS barcodes
FROM shop_listings
WHERE folded_name <> ''
GROUP BY ALL
HAVING count(*) > 1
