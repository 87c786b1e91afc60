SELECT * FROM src_inventory_items WHERE created_at >= $cutoff
