SELECT
    session_id, visit.customer_id, ended_at AS abandoned_at, order_id AS next_order_id, ordered_at AS next_order_at
FROM fct_sessions AS visit
LEFT JOIN stg_orders AS placed
    ON placed.customer_id = visit.customer_id
    AND order_id IS NOT NULL
    AND ordered_at > ended_at AND ordered_at <= ended_at + INTERVAL 168 HOUR
WHERE has_cart AND NOT has_purchase AND visit.customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ordered_at, order_id) = 1
