-- The winning product record for each key.
-- uses: normalize_all
SELECT platform_id, product_name, barcode, image_url, stock, store_id, item_id, rpc
FROM normalize_all
QUALIFY row_number() OVER (PARTITION BY platform_id, store_id ORDER BY run_id DESC, page_no DESC, pos DESC) = 1
