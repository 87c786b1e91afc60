WITH stamps (table_name, created_at) AS (
    SELECT 'raw_orders', created_at FROM raw_orders
    UNION ALL SELECT 'raw_order_items', created_at FROM raw_order_items
    UNION ALL SELECT 'raw_inventory_items', created_at FROM raw_inventory_items
    UNION ALL SELECT 'raw_events', created_at FROM raw_events
    UNION ALL SELECT 'raw_users', created_at FROM raw_users
), names (table_name) AS (
    VALUES ('raw_orders'), ('raw_order_items'), ('raw_inventory_items'), ('raw_events'), ('raw_users')
)
SELECT
    table_name,
    count(stamps.table_name) AS row_count,
    count(*) FILTER (created_at >= $as_of) AS future_rows,
    count(stamps.table_name) - count(created_at) AS undated_rows,
    max(created_at) AS latest_created_at
FROM names
LEFT JOIN stamps USING (table_name)
GROUP BY table_name
