SELECT
    line.id AS order_item_id, order_id, header.user_id AS customer_id, line.product_id,
    header.created_at::DATE AS order_date, line.status, sale_price, unit.cost AS product_cost,
    sale_price - unit.cost AS gross_profit,
    gross_profit / nullif(sale_price, 0) AS margin_pct,
    line.returned_at IS NOT NULL AS is_returned,
    line.status = 'Cancelled' AS is_cancelled,
    line.shipped_at::DATE - order_date AS days_to_ship,
    line.delivered_at::DATE - order_date AS days_to_deliver
FROM changed_order_items AS line
JOIN changed_orders AS header USING (order_id)
LEFT JOIN raw_inventory_items AS unit ON unit.id = line.inventory_item_id
WHERE header.created_at >= $cutoff
    AND header.created_at < TIMESTAMPTZ '2025-08-01'
    AND line.created_at < TIMESTAMPTZ '2025-08-01'
