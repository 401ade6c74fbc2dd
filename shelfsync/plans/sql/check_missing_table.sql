-- uses: check_suite
WITH without_rows AS (
    SELECT check_name, store_id, check_name NOT LIKE '%not_empty' AS fine, if(fine, NULL, 'ERROR'), 0,
        if(fine, 0, NULL), if(fine, 0, NULL), fine,
        if(fine, 'No products to check', 'No ' || upper(store_id[1]) || store_id[2:] || ' products found in database')
    FROM check_suite
)
SELECT 'shopee_only' AS stage, * FROM check_suite WHERE store_id = 'shopee'
UNION ALL
SELECT 'shopee_only', * FROM without_rows WHERE store_id <> 'shopee'
UNION ALL
SELECT 'no_table', * FROM without_rows
