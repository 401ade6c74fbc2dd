-- uses: page_records, scan_item_ids
WITH listed AS (
    SELECT run_id, item_id, shop_id FROM scan_item_ids
), detailed AS (
    SELECT run_id, id AS item_id, shop_id FROM page_records WHERE feed = 'shopee_detail' AND id IS NOT NULL
)
SELECT *, 'missing_detail' AS problem FROM (FROM listed EXCEPT FROM detailed)
UNION ALL
SELECT *, 'not_listed' FROM (FROM detailed EXCEPT FROM listed)
