-- uses: stock_sources
WITH newest AS (
    SELECT *, [try_cast(regexp_extract(amount, '^-?[0-9]+$') AS BIGINT) FOR amount IN amounts] AS numbers
    FROM stock_sources
    WHERE platform_id <> 'None'
    QUALIFY row_number() OVER (PARTITION BY platform_id, store_id ORDER BY run_id DESC, page_no DESC, pos DESC) = 1
)
SELECT platform_id, store_id, run_id, len(numbers) AS entries, numbers[1] AS loaded_stock,
    coalesce(list_sum(numbers[2:]), 0)::BIGINT AS hidden_stock, coalesce(list_sum(numbers), 0)::BIGINT AS total_stock
FROM newest
WHERE len(numbers) > 1
