-- uses: sightings
WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY platform_id, store_id ORDER BY run_id)
        - row_number() OVER (PARTITION BY platform_id, store_id, product_name, barcode, image_url ORDER BY run_id)
            AS island
    FROM sightings
), periods AS (
    SELECT platform_id, store_id, product_name, barcode, image_url, island,
        min(run_id) AS first_run, arg_min(extracted_at, run_id) AS valid_from, count(*) AS seen
    FROM islands GROUP BY ALL
)
SELECT platform_id, store_id, row_number() OVER product AS version_no, product_name, barcode, image_url,
    valid_from, lead(valid_from) OVER product AS valid_to, seen AS sightings
FROM periods
WINDOW product AS (PARTITION BY platform_id, store_id ORDER BY first_run)
