-- uses: sync_all
WITH commits AS (
    SELECT commit_no, writer, unnest(['shopee', 'redmart', 'lazada']) AS store_id, unnest([1, 2, 3]) AS store_no
    FROM (VALUES (1, 'shopee'), (2, 'redmart'), (3, 'lazada')) AS jobs(commit_no, writer)
), sizes AS (
    SELECT *,
        (SELECT count(*) FROM products p WHERE p.store_id = c.store_id) AS old_rows,
        (SELECT count(*) FROM sync_all s WHERE s.store_id = c.store_id) AS new_rows,
        (SELECT count(*) FROM (FROM sync_all EXCEPT FROM products) d WHERE d.store_id = c.store_id) AS differing
    FROM commits c
)
SELECT commit_no, writer, store_id, if(store_no <= commit_no, new_rows, old_rows) AS product_count,
    if(store_id = writer, new_rows - old_rows, 0) AS inserted,
    if(store_id = writer, differing - (new_rows - old_rows), 0) AS updated
FROM sizes
