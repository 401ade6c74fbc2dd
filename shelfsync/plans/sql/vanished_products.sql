WITH good_runs AS (
    SELECT DISTINCT shop_id, store_id, run_id FROM staged_products
    WHERE run_id IN (SELECT run_id FROM sync_runs WHERE status = 'success')
), last_seen AS (
    SELECT * FROM staged_products WHERE platform_id <> 'None'
    QUALIFY row_number() OVER (PARTITION BY shop_id, store_id, platform_id ORDER BY run_id DESC, seq DESC) = 1
)
SELECT shop_id, store_id, platform_id, product_name, l.run_id AS last_run_id, extracted_at AS last_seen_at,
    count(*) AS missed_runs
FROM last_seen l JOIN good_runs g USING (shop_id, store_id)
WHERE g.run_id > l.run_id
GROUP BY ALL
