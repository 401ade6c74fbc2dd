-- uses: trade_codes
WITH RECURSIVE listings AS (
    SELECT *, row_number() OVER (ORDER BY store_id, platform_id) AS node
    FROM products LEFT JOIN trade_codes USING (barcode)
    WHERE platform_id <> 'None'
), spokes AS (
    SELECT node, min(node) OVER (PARTITION BY gtin) AS hub FROM listings WHERE gtin IS NOT NULL
    UNION
    SELECT node, min(node) OVER (PARTITION BY image_url) FROM listings WHERE image_url <> ''
), links AS (
    SELECT node, hub AS other FROM spokes UNION SELECT hub, node FROM spokes
), reachable AS (
    SELECT node, node AS source FROM listings
    UNION
    SELECT other, source FROM reachable JOIN links USING (node) WHERE source < other
)
SELECT m.platform_id, m.store_id, r.store_id AS group_store_id, r.platform_id AS group_platform_id,
    count(*) OVER (PARTITION BY root) AS group_size,
    count(DISTINCT m.store_id) OVER (PARTITION BY root) AS group_stores
FROM (SELECT node, min(source) AS root FROM reachable GROUP BY node) g
JOIN listings m ON m.node = g.node
JOIN listings r ON r.node = g.root
