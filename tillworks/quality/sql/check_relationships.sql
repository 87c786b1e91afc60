WITH links (model, column_name, row_key, missing_value) AS (
    SELECT 'stg_order_items', 'order_id', order_item_id, order_id FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'product_id', order_item_id, product_id FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'customer_id', order_item_id, customer_id FROM stg_order_items
    UNION ALL SELECT 'stg_orders', 'customer_id', order_id, customer_id FROM stg_orders
    UNION ALL SELECT 'fct_order_items', 'customer_id', order_item_id, customer_id FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'product_id', order_item_id, product_id FROM fct_order_items
), parents (column_name, missing_value) AS (
    SELECT 'order_id', order_id FROM stg_orders
    UNION ALL SELECT 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'customer_id', customer_id FROM stg_users
)
SELECT * FROM links ANTI JOIN parents USING (column_name, missing_value) WHERE missing_value IS NOT NULL
