-- uses: sightings
WITH paired AS (
    SELECT *,
        lag(struct_pack(product_name, barcode, image_url, stock))
            OVER (PARTITION BY platform_id, store_id ORDER BY run_id NULLS FIRST) AS was
    FROM (FROM sightings UNION ALL BY NAME FROM products)
)
SELECT run_id, platform_id, store_id, if(was IS NULL, 'insert', 'update') AS change,
    [name FOR name IN [
        if(was.product_name IS DISTINCT FROM product_name, 'product_name', NULL),
        if(was.barcode IS DISTINCT FROM barcode, 'barcode', NULL),
        if(was.image_url IS DISTINCT FROM image_url, 'image_url', NULL),
        if(was.stock IS DISTINCT FROM stock, 'stock', NULL)
    ] IF name IS NOT NULL AND was IS NOT NULL] AS changed_fields,
    was.stock AS old_stock, product_name, barcode, image_url, stock
FROM paired
WHERE run_id IS NOT NULL AND (was IS NULL OR len(changed_fields) > 0)
