-- uses: run_audit
SELECT platform, count(run_id) AS runs, count(*) FILTER (ids_found = 0) AS runs_without_ids,
    coalesce(sum(pages), 0)::BIGINT AS pages, coalesce(sum(rejected_pages), 0)::BIGINT AS rejected_pages
FROM (VALUES ('shopee'), ('redmart'), ('lazada')) AS marketplaces(platform) LEFT JOIN run_audit USING (platform)
GROUP BY platform
