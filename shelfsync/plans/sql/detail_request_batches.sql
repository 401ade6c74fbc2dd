-- uses: scan_item_ids
SELECT run_id, place // 50 AS batch_no, count(*) AS id_count, string_agg(item_id, ',' ORDER BY place) AS item_id_list
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page_no, pos) - 1 AS place FROM scan_item_ids)
GROUP BY ALL
