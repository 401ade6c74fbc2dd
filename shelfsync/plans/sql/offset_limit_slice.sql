SELECT *, count(*) OVER () AS returned
FROM (
    SELECT row_number() OVER (ORDER BY platform_id) - 1 AS position,
        platform_id, product_name, barcode, image_url, stock
    FROM products WHERE store_id = 'lazada'
    ORDER BY platform_id LIMIT 50 OFFSET 2
)
