-- uses: chained_pages
SELECT run_id, feed, page_no, stops, reached, accepted FROM chained_pages
