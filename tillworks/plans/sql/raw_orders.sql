SELECT * FROM src_orders WHERE created_at >= $cutoff
