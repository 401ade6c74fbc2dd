-- The Shopee detail records that their run asked for, with the stock of each warehouse as text.
-- uses: page_records, scan_item_ids
SELECT d.*,
    [entry ->> '$.stock' FOR entry IN json_extract(record, '$.stock_info_v2.seller_stock[*]')] AS amounts,
    if(len(amounts) > 0, amounts[1], record ->> '$.stock_info_v2.total_available_stock') AS stock_text
FROM page_records d
WHERE feed = 'shopee_detail'
    AND EXISTS (FROM scan_item_ids i WHERE i.run_id = d.run_id AND (i.item_id = d.id OR d.id IS NULL))
