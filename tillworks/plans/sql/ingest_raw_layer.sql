SELECT
    'raw_orders' AS table_name,
    (SELECT count(*) FROM src_orders) AS source_rows,
    count(*) AS raw_rows,
    count(DISTINCT created_at::DATE) AS day_count
FROM raw_orders
UNION ALL
SELECT 'raw_order_items', (SELECT count(*) FROM src_order_items), count(*), count(DISTINCT created_at::DATE)
FROM raw_order_items
UNION ALL
SELECT 'raw_inventory_items', (SELECT count(*) FROM src_inventory_items), count(*), count(DISTINCT created_at::DATE)
FROM raw_inventory_items
UNION ALL
SELECT 'raw_events', (SELECT count(*) FROM src_events), count(*), count(DISTINCT created_at::DATE)
FROM raw_events
UNION ALL SELECT 'raw_users', count(*), count(*), NULL FROM src_users
UNION ALL SELECT 'raw_products', count(*), count(*), NULL FROM src_products
UNION ALL SELECT 'raw_distribution_centers', count(*), count(*), NULL FROM src_distribution_centers
