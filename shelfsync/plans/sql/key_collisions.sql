SELECT platform_id, store_id, if(platform_id = 'None', 'missing_id', 'shared_id') AS cause,
    count(DISTINCT shop_id) AS shops, count(DISTINCT (run_id, seq)) AS records, count(DISTINCT product_name) AS names,
    first(shop_id ORDER BY run_id DESC, seq DESC) AS winner_shop_id
FROM staged_products
GROUP BY platform_id, store_id
HAVING platform_id = 'None' OR shops > 1
