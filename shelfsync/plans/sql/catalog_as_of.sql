SELECT platform_id, product_name, barcode, image_url, stock, store_id, item_id, rpc, run_id
FROM (FROM products UNION ALL BY NAME FROM staged_products WHERE extracted_at <= TIMESTAMP '2025-03-06')
QUALIFY row_number() OVER (PARTITION BY platform_id, store_id ORDER BY run_id DESC NULLS LAST, seq DESC) = 1
