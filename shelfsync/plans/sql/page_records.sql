-- Every record of every ok page, with its numeric id.
-- uses: chained_pages
SELECT *,
    try_cast(regexp_extract(record ->> if(feed = 'redmart', '$.rpc', '$.item_id'), '^-?[0-9]+$') AS BIGINT) AS id,
    coalesce(id::VARCHAR, 'None') AS platform_id
FROM (
    SELECT run_id, feed, page_no, shop_id, fetched_at, accepted,
        unnest(range(len(records)))::INT AS pos, unnest(records) AS record
    FROM chained_pages
)
