-- uses: listed_details
SELECT run_id, page_no, pos, id AS item_id,
    record ->> '$.item_name' AS item_name, record ->> '$.gtin_code' AS gtin_code, record ->> '$.item_sku' AS item_sku,
    CASE WHEN json_type(record, '$.image.image_url_list') = 'ARRAY'
        THEN record ->> '$.image.image_url_list[*]' END AS image_urls,
    CASE WHEN json_type(record, '$.stock_info_v2.seller_stock') = 'ARRAY'
        THEN [try_cast(regexp_extract(amount, '^-?[0-9]+$') AS BIGINT) FOR amount IN amounts] END AS seller_stocks,
    try_cast(regexp_extract(record ->> '$.stock_info_v2.total_available_stock', '^-?[0-9]+$') AS BIGINT)
        AS total_available_stock
FROM listed_details
