SELECT
    inventory_item_id,
    count(*) AS line_count,
    min(order_item_id) AS first_order_item_id,
    max(order_item_id) AS last_order_item_id
FROM (
    SELECT DISTINCT inventory_item_id, order_item_id, order_id
    FROM int_order_items_costed
    JOIN stg_orders USING (order_id)
    WHERE product_cost IS NOT NULL)
GROUP BY inventory_item_id
HAVING count(*) > 1
