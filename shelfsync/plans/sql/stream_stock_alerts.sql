SELECT platform_id, store_id, shop_id, stock, extracted_at AS last_seen_at,
    max(extracted_at) FILTER (stock > 0) OVER (PARTITION BY platform_id, store_id) AS last_in_stock_at
FROM staged_products
WHERE platform_id <> 'None' AND stock IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY platform_id, store_id ORDER BY run_id DESC, seq DESC) = 1 AND stock <= 0
