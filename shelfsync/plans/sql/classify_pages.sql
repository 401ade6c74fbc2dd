-- uses: parsed_pages
SELECT run_id, feed, page_no, verdict, len(records) AS record_count FROM parsed_pages
