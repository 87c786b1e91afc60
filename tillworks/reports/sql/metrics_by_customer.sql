SELECT * EXCLUDE (grain, month, product_id, order_id) FROM metrics_at_each_grain WHERE grain = 'customer'
