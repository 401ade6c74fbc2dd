WITH lists AS (
    SELECT DISTINCT request_id,
        string_split(
            replace(upper(regexp_extract(split_part(url, '#', 1), '[?&]item_id_list=([^&]+)', 1)), '%2C', ','), ','
        ) AS ids
    FROM api_requests WHERE feed = 'shopee_detail'
), asked AS (
    SELECT request_id, unnest(range(len(ids)))::INT AS pos, unnest(ids) AS platform_id FROM lists
)
SELECT request_id, pos, platform_id, store_id IS NOT NULL AS found, product_name, barcode, stock
FROM asked LEFT JOIN (FROM products WHERE store_id = 'shopee') USING (platform_id)
WHERE regexp_full_match(platform_id, '[0-9]+')
