WITH merged AS (
    SELECT * FROM staged_products
    QUALIFY row_number() OVER (PARTITION BY platform_id, store_id ORDER BY run_id DESC, seq DESC) = 1
)
SELECT 'products' AS table_name,
    unnest(['platform_id', 'product_name', 'barcode', 'image_url', 'stock', 'store_id', 'item_id', 'rpc'])
        AS column_name,
    unnest(['string', 'string', 'string', 'string', 'bigint', 'string', 'bigint', 'bigint']) AS data_type,
    count(*) AS row_count,
    unnest([count(platform_id), count(product_name), count(barcode), count(image_url),
        count(stock), count(store_id), count(item_id), count(rpc)]) AS filled_count
FROM merged
