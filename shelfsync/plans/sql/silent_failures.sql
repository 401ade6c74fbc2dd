-- uses: run_audit, page_coverage
SELECT run_id, shop_id, platform, pages, rejected_pages, announced_total, fetched_records
FROM run_audit LEFT JOIN page_coverage USING (run_id)
WHERE status = 'success' AND (rejected_pages > 0 OR fetched_records < announced_total)
