SELECT * RENAME (id AS order_item_id, user_id AS customer_id, created_at AS ordered_at)
FROM raw_order_items
WHERE created_at < $as_of
