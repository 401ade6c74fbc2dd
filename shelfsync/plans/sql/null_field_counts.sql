WITH cells AS (
    SELECT store_id,
        unnest(['platform_id', 'product_name', 'barcode', 'image_url', 'stock', 'item_id', 'rpc']) AS field,
        unnest([platform_id, product_name, barcode, image_url, stock::VARCHAR, item_id::VARCHAR, rpc::VARCHAR]) AS cell
    FROM products
)
SELECT store_id, field, count(*) AS product_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, '[ \t\r\n]*')) AS blank_count, null_count / product_count AS null_share
FROM cells
GROUP BY store_id, field
