SELECT
    id AS order_item_id, order_id, product_id, user_id AS customer_id, status,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN status NOT IN ('Processing', 'Shipped', 'Complete', 'Returned', 'Cancelled') THEN 'bad_status'
        WHEN NOT EXISTS (FROM src_orders AS header WHERE header.order_id = line.order_id) THEN 'unknown_order'
        WHEN product_id IS NOT NULL AND NOT EXISTS (FROM src_products AS p WHERE p.id = line.product_id)
            THEN 'unknown_product'
        WHEN user_id IS NOT NULL AND NOT EXISTS (FROM src_users AS u WHERE u.id = line.user_id)
            THEN 'unknown_customer'
    END AS reason
FROM src_order_items AS line
WHERE reason IS NOT NULL
