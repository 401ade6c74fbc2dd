-- uses: latest_page_records
FROM latest_page_records
UNION ALL BY NAME
FROM products ANTI JOIN latest_page_records USING (platform_id, store_id)
