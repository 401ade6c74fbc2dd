-- uses: current_orders
SELECT shop_id, epoch_ms(create_time * 1000)::DATE AS created_on, coalesce(order_status, 'UNKNOWN') AS order_status,
    count(*) AS order_count
FROM current_orders
WHERE create_time IS NOT NULL
GROUP BY ALL
