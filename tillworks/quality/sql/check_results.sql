WITH keyed (model, column_name) AS (
    VALUES
        ('stg_orders', 'order_id'),
        ('stg_order_items', 'order_item_id'),
        ('stg_inventory_items', 'inventory_item_id'),
        ('stg_events', 'event_id'),
        ('stg_users', 'customer_id'),
        ('stg_products', 'product_id'),
        ('stg_distribution_centers', 'distribution_center_id'),
        ('fct_order_items', 'order_item_id')
), checks (model, column_name, check_name) AS (
    SELECT *, unnest(['unique', 'not_null']) FROM keyed
    UNION ALL SELECT unnest(['stg_order_items', 'fct_order_items']), 'status', 'accepted_values'
    UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null'
    UNION ALL SELECT 'stg_order_items', unnest(['order_id', 'product_id', 'customer_id']), 'relationships'
    UNION ALL SELECT 'stg_orders', 'customer_id', 'relationships'
    UNION ALL SELECT 'fct_order_items', unnest(['order_id', 'customer_id', 'product_id', 'order_date']), 'not_null'
    UNION ALL SELECT 'fct_order_items', unnest(['customer_id', 'product_id']), 'relationships'
), offences (model, column_name, check_name) AS (
    SELECT model, column_name, 'unique' FROM check_unique
    UNION ALL SELECT model, 'status', 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT model, column_name, 'relationships' FROM check_relationships
    UNION ALL SELECT 'fct_order_items', column_name, 'not_null' FROM check_not_null
    UNION ALL SELECT model, column_name, 'not_null' FROM model_keys WHERE key_value IS NULL AND model LIKE 'stg%'
    UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null' FROM stg_order_items WHERE order_id IS NULL
)
SELECT model, column_name, check_name, count(offences.model) AS failures, count(offences.model) = 0 AS passed
FROM checks
LEFT JOIN offences USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
