-- The audit table without its load id, which differs from load to load.
-- uses: chained_pages, scan_item_ids, normalize_all
SELECT p.run_id, p.shop_id, p.platform, s.started_at, s.status, p.pages, p.rejected_pages,
    CASE WHEN p.platform = 'shopee' THEN (SELECT count(*) FROM scan_item_ids i WHERE i.run_id = p.run_id) END
        AS ids_found,
    (SELECT count(*) FROM normalize_all r WHERE r.run_id = p.run_id) AS records,
    (SELECT count(DISTINCT platform_id) FROM normalize_all r WHERE r.run_id = p.run_id) AS keys_written
FROM (
    SELECT run_id, shop_id, platform, count(*) AS pages, count(*) FILTER (NOT accepted) AS rejected_pages
    FROM chained_pages GROUP BY ALL
) p LEFT JOIN sync_runs s USING (run_id)
