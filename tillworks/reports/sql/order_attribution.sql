WITH placed AS (SELECT row_number() OVER () AS row_id, order_id, customer_id, ordered_at FROM stg_orders)
SELECT
    order_id,
    placed.customer_id,
    ordered_at,
    count(traffic_source) AS touch_count,
    first(traffic_source ORDER BY event_at, traffic_source) AS first_source,
    first(traffic_source ORDER BY event_at DESC, traffic_source) AS last_source
FROM placed
LEFT JOIN stg_events AS touch
    ON touch.customer_id = placed.customer_id
    AND traffic_source IS NOT NULL
    AND epoch_us(event_at) BETWEEN epoch_us(ordered_at) - epoch_us(INTERVAL 720 HOUR) AND epoch_us(ordered_at)
GROUP BY row_id, order_id, placed.customer_id, ordered_at
