SELECT * FROM src_order_items WHERE order_id IN (SELECT order_id FROM raw_orders)
