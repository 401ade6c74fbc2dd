-- uses: page_records
SELECT run_id, page_no, pos, shop_id, id AS item_id
FROM page_records
WHERE feed = 'shopee_list' AND accepted AND id IS NOT NULL AND (record ->> '$.item_status') = 'NORMAL'
