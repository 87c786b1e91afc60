WITH required AS (SELECT order_item_id, order_id, customer_id, product_id, order_date FROM fct_order_items)
SELECT 'order_item_id' AS column_name, * FROM required WHERE order_item_id IS NULL
UNION ALL SELECT 'order_id', * FROM required WHERE order_id IS NULL
UNION ALL SELECT 'customer_id', * FROM required WHERE customer_id IS NULL
UNION ALL SELECT 'product_id', * FROM required WHERE product_id IS NULL
UNION ALL SELECT 'order_date', * FROM required WHERE order_date IS NULL
