-- uses: chained_pages
SELECT run_id, page_no, page_offset, coalesce(total, 0) AS total_count, len(records) AS fetched, has_next_page,
    sum(len(records)) OVER (PARTITION BY run_id ORDER BY page_no)::BIGINT AS running_fetched,
    [try_cast(regexp_extract(entry ->> '$.item_id', '^-?[0-9]+$') AS BIGINT) FOR entry IN records[1:5]] AS first_ids
FROM chained_pages
WHERE accepted AND feed = 'shopee_list'
