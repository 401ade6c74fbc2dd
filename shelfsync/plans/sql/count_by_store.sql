SELECT store_id, count(*) AS product_count FROM products GROUP BY store_id
