-- Each distinct page with its body as JSON, its verdict and its list of records.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM api_pages)
), payloads AS (
    SELECT *,
        json_extract(doc, CASE feed
            WHEN 'shopee_list' THEN '$.response'
            WHEN 'shopee_detail' THEN '$.response.item_list'
            WHEN 'redmart' THEN '$.result.data'
            ELSE '$.data.products' END) AS payload,
        CASE
            WHEN feed LIKE 'shopee%' THEN nullif(doc ->> '$.error', '')
            WHEN json_type(doc, '$.code') = 'NULL' THEN 'None'
            WHEN json_type(doc, '$.code') <> 'VARCHAR' OR (doc ->> '$.code') <> '0' THEN doc ->> '$.code'
        END AS error_code
    FROM documents
), verdicts AS (
    SELECT *,
        CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN error_code IS NOT NULL THEN 'error'
            WHEN coalesce(json_type(payload), 'NULL') = 'NULL' THEN 'unexpected'
            ELSE 'ok'
        END AS verdict,
        CASE feed WHEN 'shopee_list' THEN payload -> '$.item' ELSE payload END AS items
    FROM payloads
)
SELECT *,
    CASE
        WHEN verdict = 'ok' AND json_type(items) = 'ARRAY' THEN json_extract(items, '$[*]')
        WHEN verdict = 'ok' AND json_type(items) = 'OBJECT' THEN [items]
        ELSE []
    END AS records,
    coalesce((doc ->> '$.response.has_next_page') = 'true', false) AS has_next_page,
    try_cast(regexp_extract(doc ->> '$.response.next_offset', '^-?[0-9]+$') AS BIGINT) AS next_offset,
    try_cast(regexp_extract(doc ->> CASE feed
        WHEN 'shopee_list' THEN '$.response.total_count'
        WHEN 'redmart' THEN '$.result.total'
        ELSE '$.data.total_products' END, '^-?[0-9]+$') AS BIGINT) AS total
FROM verdicts
