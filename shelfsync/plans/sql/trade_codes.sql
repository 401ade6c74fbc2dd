-- Every barcode of the catalog and of the flat records, with its status and comparable form.
SELECT barcode,
    CASE
        WHEN coalesce(code, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(code, '[0-9]+') OR len(code) NOT IN (8, 12, 13, 14) THEN 'not_gtin'
        WHEN regexp_full_match(code, '0+') THEN 'placeholder'
        WHEN list_sum([
            (ascii(code[len(code) - place]) - 48) * if(place % 2 = 0, 1, 3) FOR place IN range(len(code))
        ]) % 10 <> 0 THEN 'bad_check_digit'
        ELSE 'valid'
    END AS status,
    if(status = 'valid', lpad(code, 14, '0'), NULL) AS gtin
FROM (
    SELECT barcode, trim(barcode, ' ') AS code
    FROM (SELECT barcode FROM products UNION SELECT barcode FROM staged_products)
)
