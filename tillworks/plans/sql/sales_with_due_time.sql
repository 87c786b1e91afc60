-- The revenue fact straight from the source, with the moment by which both line and order existed.
SELECT
    line.id AS order_item_id,
    line.order_id,
    header.user_id AS customer_id,
    line.product_id,
    header.created_at::DATE AS order_date,
    line.status,
    line.sale_price,
    unit.cost AS product_cost,
    line.sale_price - unit.cost AS gross_profit,
    (line.sale_price - unit.cost) / nullif(line.sale_price, 0) AS margin_pct,
    line.returned_at IS NOT NULL AS is_returned,
    line.status = 'Cancelled' AS is_cancelled,
    line.shipped_at::DATE - header.created_at::DATE AS days_to_ship,
    line.delivered_at::DATE - header.created_at::DATE AS days_to_deliver,
    greatest(line.created_at, header.created_at) AS due_at
FROM src_order_items AS line
JOIN src_orders AS header ON header.order_id = line.order_id
LEFT JOIN raw_inventory_items AS unit ON unit.id = line.inventory_item_id
WHERE line.created_at < $as_of AND header.created_at >= $cutoff AND header.created_at < $as_of
