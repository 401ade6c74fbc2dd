-- uses: latest_page_records
SELECT * EXCLUDE (item_id, rpc) FROM latest_page_records
