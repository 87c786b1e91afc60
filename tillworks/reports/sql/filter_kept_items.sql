SELECT * FROM fct_order_items WHERE NOT (is_returned OR is_cancelled)
