SELECT * EXCLUDE (product_name, product_brand) RENAME (id AS inventory_item_id, created_at AS received_at)
FROM raw_inventory_items
