WITH headers AS (
    SELECT * FROM stg_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ordered_at, customer_id, status, item_count) = 1
)
SELECT
    order_id, customer_id, ordered_at::DATE AS order_date, status, item_count,
    coalesce(items_sold, 0) AS items_sold, gross_revenue, gross_profit, net_revenue, net_profit
FROM headers
LEFT JOIN metrics_by_order USING (order_id)
