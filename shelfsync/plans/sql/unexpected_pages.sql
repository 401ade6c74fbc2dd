-- uses: parsed_pages
SELECT run_id, feed, page_no,
    CASE
        WHEN json_type(doc) = 'VARCHAR' THEN 'string'
        WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(doc))
    END AS json_type,
    CASE WHEN json_type(doc) = 'OBJECT' THEN json_keys(doc) END AS top_keys
FROM parsed_pages
WHERE verdict IN ('not_object', 'unexpected')
