WITH kept_orders AS (SELECT * FROM src_orders WHERE created_at >= '2025-01-01')
SELECT table_name, created_at::DATE AS created_date, count(*) AS row_count
FROM (
    SELECT 'raw_orders' AS table_name, created_at FROM kept_orders
    UNION ALL
    SELECT 'raw_order_items', created_at FROM src_order_items WHERE order_id IN (SELECT order_id FROM kept_orders)
    UNION ALL
    SELECT 'raw_inventory_items', created_at FROM src_inventory_items WHERE created_at >= '2025-01-01'
    UNION ALL
    SELECT 'raw_events', created_at FROM src_events WHERE created_at >= '2025-01-01'
)
GROUP BY ALL
