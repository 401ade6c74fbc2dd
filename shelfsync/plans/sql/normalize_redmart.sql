-- uses: page_records
SELECT run_id, page_no, pos, platform_id, record ->> '$.title' AS product_name, record ->> '$.barcodes[0]' AS barcode,
    NULL::VARCHAR AS image_url, NULL::BIGINT AS stock, 'redmart' AS store_id, id AS rpc
FROM page_records
WHERE feed = 'redmart' AND accepted
