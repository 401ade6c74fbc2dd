-- uses: stream_merge_staged
SELECT m.* EXCLUDE (run_id),
    CASE
        WHEN m.run_id IS NULL THEN 'kept'
        WHEN p.store_id IS NULL THEN 'inserted'
        WHEN (m.product_name, m.barcode, m.image_url, m.stock, m.item_id, m.rpc)
            IS DISTINCT FROM (p.product_name, p.barcode, p.image_url, p.stock, p.item_id, p.rpc) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM stream_merge_staged m LEFT JOIN products p ON p.platform_id = m.platform_id AND p.store_id = m.store_id
