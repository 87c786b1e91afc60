SELECT * RENAME (user_id AS customer_id, created_at AS ordered_at, num_of_item AS item_count)
FROM raw_orders
WHERE created_at < $as_of
