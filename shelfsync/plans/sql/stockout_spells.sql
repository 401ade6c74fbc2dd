-- uses: sightings
WITH refills AS (FROM sightings WHERE stock > 0)
SELECT s.platform_id, s.store_id, min(s.run_id) AS first_run_id, arg_min(s.extracted_at, s.run_id) AS started_at,
    count(*) AS sightings, r.extracted_at AS restocked_at, r.stock AS restocked_to
FROM sightings s
ASOF LEFT JOIN refills r ON r.platform_id = s.platform_id AND r.store_id = s.store_id AND s.run_id < r.run_id
WHERE s.stock <= 0
GROUP BY s.platform_id, s.store_id, r.run_id, r.extracted_at, r.stock
