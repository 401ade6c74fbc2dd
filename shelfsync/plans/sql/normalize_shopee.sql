-- uses: listed_details
SELECT run_id, page_no, pos, platform_id, record ->> '$.item_name' AS product_name,
    CASE WHEN coalesce(record ->> '$.gtin_code', '') IN ('', '00')
        THEN record ->> '$.item_sku' ELSE record ->> '$.gtin_code' END AS barcode,
    record ->> '$.image.image_url_list[0]' AS image_url,
    try_cast(regexp_extract(stock_text, '^-?[0-9]+$') AS BIGINT) AS stock,
    'shopee' AS store_id, id AS item_id
FROM listed_details
