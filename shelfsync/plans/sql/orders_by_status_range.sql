-- uses: current_orders
SELECT shop_id, order_sn, order_status, create_time,
    row_number() OVER (PARTITION BY shop_id ORDER BY create_time, order_sn)::INT AS position,
    count(*) OVER (PARTITION BY shop_id) > 100 AS more
FROM current_orders
WHERE order_status = 'COMPLETED' AND create_time BETWEEN 1740787200 AND 1741737600
QUALIFY position <= 100
