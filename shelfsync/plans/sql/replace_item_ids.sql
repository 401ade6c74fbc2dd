-- uses: scan_item_ids
SELECT shop_id, run_id, page_no, pos, item_id
FROM scan_item_ids
WHERE run_id IN (SELECT max(run_id) FROM api_pages WHERE feed = 'shopee_list' GROUP BY shop_id)
