-- uses: page_records
SELECT run_id, page_no, pos, platform_id, record ->> '$.attributes.name' AS product_name,
    record ->> '$.skus[0].SellerSku' AS barcode,
    [image FOR image IN (record ->> '$.skus[0].Images[*]') IF image <> ''][1] AS image_url,
    try_cast(regexp_extract(record ->> '$.skus[0].quantity', '^-?[0-9]+$') AS BIGINT) AS stock,
    'lazada' AS store_id, id AS item_id
FROM page_records
WHERE feed = 'lazada' AND accepted
