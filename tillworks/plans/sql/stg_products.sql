SELECT * RENAME (id AS product_id, name AS product_name) FROM raw_products
