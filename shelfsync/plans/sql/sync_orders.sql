-- uses: current_orders, normalize_order_pages
WITH listed AS (
    SELECT *, floor(epoch(fetched_at))::BIGINT AS status_time FROM normalize_order_pages
    WHERE order_sn <> '' AND order_status <> ''
    QUALIFY row_number() OVER (PARTITION BY shop_id, order_sn ORDER BY fetched_at DESC, call_id DESC, pos DESC) = 1
), met AS (
    SELECT shop_id, order_sn, create_time, call_id, status_time, update_time,
        listed.order_status AS listed_status, current_orders.order_status AS reported_status,
        update_time IS NULL OR status_time > update_time AS is_newer
    FROM current_orders FULL JOIN listed USING (shop_id, order_sn)
)
SELECT shop_id, order_sn, if(is_newer, listed_status, reported_status) AS order_status, create_time,
    if(is_newer, status_time, update_time) AS status_time, if(is_newer, call_id, NULL) AS call_id
FROM met
