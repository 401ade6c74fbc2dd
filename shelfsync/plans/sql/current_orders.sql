-- The current state of each order.
SELECT * FROM shop_orders
QUALIFY row_number() OVER (
    PARTITION BY shop_id, order_sn ORDER BY update_time DESC, order_status DESC NULLS LAST, create_time DESC NULLS LAST
) = 1
