-- uses: stock_sources
SELECT * EXCLUDE (amounts)
FROM stock_sources
WHERE raw_value IS NOT NULL AND try_cast(regexp_extract(raw_value, '^-?[0-9]+$') AS BIGINT) IS NULL
