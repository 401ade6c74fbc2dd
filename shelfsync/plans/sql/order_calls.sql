-- Each distinct call of the order listing with its body as JSON and its verdict.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM (SELECT DISTINCT * FROM order_pages)
)
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN (doc ->> '$.error') <> '' THEN 'error'
        WHEN coalesce(json_type(doc, '$.response.order_list'), 'NULL') = 'NULL' THEN 'unexpected'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict = 'ok' THEN coalesce((doc ->> '$.response.more') = 'true', false) END AS more
FROM documents
