SELECT * FROM src_events WHERE created_at >= $cutoff
