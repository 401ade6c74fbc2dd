-- What each run last saw of each product with an id.
SELECT * FROM staged_products
WHERE platform_id <> 'None'
QUALIFY row_number() OVER (PARTITION BY run_id, platform_id, store_id ORDER BY seq DESC) = 1
