-- The latest record of each shop's own products.
SELECT * FROM staged_products
WHERE platform_id <> 'None'
QUALIFY row_number() OVER (PARTITION BY shop_id, store_id, platform_id ORDER BY run_id DESC, seq DESC) = 1
