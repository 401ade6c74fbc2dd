-- uses: page_records
SELECT feed, regexp_replace(node.fullkey[3:], '\[[0-9]+\]', '[]', 'g') AS path,
    CASE
        WHEN node.type = 'VARCHAR' THEN 'string'
        WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(node.type)
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT (run_id, page_no, pos)) AS records,
    min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM page_records, json_tree(record) AS node
WHERE feed <> 'shopee_list' AND node.fullkey <> '$'
GROUP BY ALL
