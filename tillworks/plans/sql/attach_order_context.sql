SELECT
    order_item_id, order_id, header.customer_id, product_id, header.ordered_at::DATE AS order_date,
    line.* EXCLUDE (order_item_id, order_id, product_id, inventory_item_id, item_created_at)
FROM int_order_items_costed AS line
JOIN stg_orders AS header USING (order_id)
