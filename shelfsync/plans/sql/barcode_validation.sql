-- uses: trade_codes
SELECT platform_id, store_id, p.barcode, status, gtin
FROM products p JOIN trade_codes c ON c.barcode IS NOT DISTINCT FROM p.barcode
