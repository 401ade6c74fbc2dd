WITH days AS (
    SELECT unnest(generate_series(min(extracted_at)::DATE, max(extracted_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM staged_products
), states AS (
    SELECT day, store_id, stock
    FROM days JOIN (FROM products UNION ALL BY NAME FROM staged_products)
        ON coalesce(extracted_at::DATE, DATE '0001-01-01') <= day
    QUALIFY row_number() OVER (PARTITION BY day, platform_id, store_id ORDER BY run_id DESC NULLS LAST, seq DESC) = 1
)
SELECT day, store_id, count(*) AS product_count, count(*) FILTER (stock > 0) AS in_stock,
    count(*) FILTER (stock <= 0) AS out_of_stock, count(*) FILTER (stock IS NULL) AS unknown_stock,
    coalesce(sum(stock) FILTER (stock > 0), 0)::BIGINT AS units
FROM states
GROUP BY ALL
