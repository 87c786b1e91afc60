SELECT 'stg_orders' AS model, 'order_id' AS column_name, order_id AS key_value FROM stg_orders
UNION ALL SELECT 'stg_order_items', 'order_item_id', order_item_id FROM stg_order_items
UNION ALL SELECT 'stg_inventory_items', 'inventory_item_id', inventory_item_id FROM stg_inventory_items
UNION ALL SELECT 'stg_events', 'event_id', event_id FROM stg_events
UNION ALL SELECT 'stg_users', 'customer_id', customer_id FROM stg_users
UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products
UNION ALL SELECT 'stg_distribution_centers', 'distribution_center_id', id FROM src_distribution_centers
UNION ALL SELECT 'fct_order_items', 'order_item_id', order_item_id FROM fct_order_items
