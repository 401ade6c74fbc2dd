-- uses: parsed_pages
SELECT feed, error_code, coalesce(doc ->> '$.message', 'Unknown error') AS message,
    count(*) AS pages, count(DISTINCT run_id) AS runs, count(DISTINCT shop_id) AS shops,
    min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM parsed_pages
WHERE verdict = 'error'
GROUP BY ALL
