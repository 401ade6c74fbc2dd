-- uses: chained_pages
SELECT run_id, feed,
    arg_min(total, page_no) FILTER (accepted AND total IS NOT NULL) AS announced_total,
    arg_min(greatest(ceil(total / page_size), 1), page_no) FILTER (accepted AND total IS NOT NULL)::BIGINT
        AS expected_pages,
    count(*) FILTER (accepted) AS accepted_pages,
    sum(if(accepted, len(records), 0))::BIGINT AS fetched_records,
    fetched_records >= announced_total AS complete
FROM chained_pages
WHERE feed <> 'shopee_detail'
GROUP BY run_id, feed
