-- uses: list_detail_mismatches
SELECT run_id, place // 50 AS batch_no, count(*) AS id_count, string_agg(item_id, ',' ORDER BY place) AS item_id_list
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY item_id) - 1 AS place
    FROM list_detail_mismatches WHERE problem = 'missing_detail'
)
GROUP BY ALL
