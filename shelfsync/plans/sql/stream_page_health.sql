-- uses: parsed_pages
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS pages,
    count(*) FILTER (verdict = 'ok') AS ok_pages, count(*) FILTER (verdict = 'error') AS error_pages,
    count(*) FILTER (verdict = 'malformed') AS malformed_pages,
    count(*) FILTER (verdict IN ('not_object', 'unexpected')) AS odd_pages, sum(len(records))::BIGINT AS records
FROM parsed_pages
GROUP BY ALL
