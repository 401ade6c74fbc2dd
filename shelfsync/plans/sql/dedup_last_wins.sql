SELECT run_id, platform_id, store_id, seq, product_name, barcode, image_url, stock,
    count(*) OVER same_key AS occurrences,
    count(DISTINCT json_array(product_name, barcode, image_url, stock)) OVER same_key > 1 AS conflicting
FROM (SELECT DISTINCT * FROM staged_products)
WINDOW same_key AS (PARTITION BY run_id, platform_id, store_id)
QUALIFY seq = max(seq) OVER same_key
