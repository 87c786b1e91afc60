SELECT * EXCLUDE (grain, month, customer_id, order_id) FROM metrics_at_each_grain WHERE grain = 'product'
