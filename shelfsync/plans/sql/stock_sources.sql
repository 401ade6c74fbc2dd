-- Where the stock of each Shopee and Lazada record is read from.
-- uses: page_records, listed_details
SELECT run_id, page_no, pos, platform_id, 'shopee' AS store_id,
    if(len(amounts) > 0, 'stock', 'total_available_stock') AS field, stock_text AS raw_value, amounts
FROM listed_details
UNION ALL
SELECT run_id, page_no, pos, platform_id, 'lazada', 'quantity', record ->> '$.skus[0].quantity',
    [variant ->> '$.quantity' FOR variant IN json_extract(record, '$.skus[*]')]
FROM page_records
WHERE feed = 'lazada' AND accepted
