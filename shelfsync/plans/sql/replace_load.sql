WITH chosen AS (
    SELECT * FROM staged_products
    WHERE run_id IN (SELECT run_id FROM sync_runs WHERE status = 'success')
    QUALIFY run_id = max(run_id) OVER (PARTITION BY shop_id, store_id)
)
SELECT platform_id, product_name, barcode, image_url, stock, store_id, item_id, rpc
FROM chosen
QUALIFY row_number() OVER (PARTITION BY platform_id, store_id ORDER BY run_id DESC, seq DESC) = 1
