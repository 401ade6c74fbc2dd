-- uses: sync_all
FROM sync_all WHERE store_id = 'shopee' UNION ALL BY NAME FROM products WHERE store_id <> 'shopee'
