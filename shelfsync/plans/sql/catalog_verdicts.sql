-- The six verdicts on the table `checked`, which the statement that uses this must define first.
WITH stores AS (
    SELECT s.store_id, s.title, count(c.store_id) AS product_count,
        count(c.store_id) - count(platform_id) AS no_id, count(c.store_id) - count(product_name) AS no_name
    FROM (VALUES ('shopee', 'Shopee'), ('redmart', 'Redmart'), ('lazada', 'Lazada')) AS s(store_id, title)
    LEFT JOIN checked c ON c.store_id = s.store_id
    GROUP BY ALL
)
SELECT store_id || '_products_not_empty' AS check_name, store_id, product_count > 0 AS passed,
    if(passed, NULL, 'ERROR') AS severity, product_count,
    NULL::BIGINT AS null_platform_id, NULL::BIGINT AS null_product_name, false AS skipped,
    if(passed, format('Found {} {} products', product_count, title), format('No {} products found in database', title))
        AS description
FROM stores
UNION ALL
SELECT store_id || '_products_have_required_fields', store_id, no_id + no_name = 0,
    if(no_id + no_name = 0, NULL, 'WARN'), product_count, no_id, no_name, product_count = 0,
    CASE
        WHEN product_count = 0 THEN 'No products to check'
        WHEN no_id + no_name = 0 THEN 'All required fields are populated'
        ELSE concat_ws('; ',
            nullif(no_id, 0) || ' products missing platform_id', nullif(no_name, 0) || ' products missing product_name')
    END
FROM stores
