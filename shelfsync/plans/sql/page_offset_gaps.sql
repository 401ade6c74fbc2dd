-- uses: chained_pages
SELECT run_id, feed, page_no, page_offset,
    lag(coalesce(if(feed = 'shopee_list', next_offset, NULL), page_offset + page_size), 1, 0)
        OVER (PARTITION BY run_id, feed ORDER BY page_no) AS expected_offset,
    page_offset - expected_offset AS gap
FROM chained_pages
WHERE reached AND feed IN ('shopee_list', 'lazada')
QUALIFY gap <> 0
