SELECT * EXCLUDE (grain, month, customer_id, product_id) FROM metrics_at_each_grain WHERE grain = 'order'
