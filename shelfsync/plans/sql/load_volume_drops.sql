WITH loads AS (
    SELECT run_id, shop_id, store_id, count(DISTINCT nullif(platform_id, 'None')) AS product_count
    FROM staged_products GROUP BY ALL
)
SELECT run_id, l.shop_id, store_id, status, product_count,
    lag(run_id) OVER account AS previous_run_id, lag(product_count) OVER account AS previous_count
FROM loads l LEFT JOIN sync_runs USING (run_id)
WINDOW account AS (PARTITION BY l.shop_id, store_id ORDER BY run_id)
QUALIFY 2 * product_count < previous_count
