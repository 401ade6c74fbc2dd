-- uses: chained_pages
SELECT run_id, feed, page_no, shop_id, fetched_at, if(verdict = 'ok', 'after_stop', verdict) AS reason, body
FROM chained_pages
WHERE NOT accepted
