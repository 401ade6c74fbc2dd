-- uses: order_calls
WITH entries AS (
    SELECT call_id, generate_subscripts(listed, 1) - 1 AS pos, unnest(listed) AS entry
    FROM (SELECT call_id, json_extract(doc, '$.response.order_list[*]') AS listed FROM order_calls WHERE verdict = 'ok')
)
SELECT call_id, coalesce(pos, -1)::INTEGER AS pos, shop_id, asked_status, fetched_at, verdict,
    entry ->> '$.order_sn' AS order_sn, entry ->> '$.order_status' AS order_status, more,
    CASE WHEN verdict = 'error' THEN doc ->> '$.error' END AS error_code,
    CASE WHEN verdict = 'error' THEN coalesce(doc ->> '$.message', 'Unknown error') END AS message
FROM order_calls LEFT JOIN entries USING (call_id)
