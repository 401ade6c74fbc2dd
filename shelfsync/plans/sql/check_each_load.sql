-- uses: normalize_all
SELECT run_id, shop_id, platform, count(platform_id) AS records,
    count(*) FILTER (platform_id = 'None') AS missing_id,
    count(platform_id) - count(product_name) AS null_product_name,
    CASE WHEN records = 0 THEN 'ERROR' WHEN missing_id > 0 OR null_product_name > 0 THEN 'WARN' ELSE 'PASS' END
        AS verdict
FROM (SELECT DISTINCT run_id, shop_id, platform FROM api_pages) LEFT JOIN normalize_all USING (run_id)
GROUP BY run_id, shop_id, platform
