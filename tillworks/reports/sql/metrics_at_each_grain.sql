WITH totals AS (
    SELECT
        CASE 0
            WHEN grouping(month) THEN 'month'
            WHEN grouping(customer_id) THEN 'customer'
            WHEN grouping(product_id) THEN 'product'
            WHEN grouping(order_id) THEN 'order'
            ELSE 'all'
        END AS grain,
        month, customer_id, product_id, order_id,
        sum(sale_price) AS revenue,
        sum(gross_profit) AS profit,
        sum(CASE WHEN kept THEN sale_price END) AS net_revenue,
        sum(CASE WHEN kept THEN gross_profit END) AS net_profit,
        sum(CASE WHEN is_returned THEN gross_profit END) AS return_cost,
        count(*) AS lines,
        count(*) FILTER (is_returned) AS returned,
        count(*) FILTER (is_cancelled) AS cancelled,
        count(DISTINCT order_id) AS order_count,
        avg(days_to_ship) AS avg_days_to_ship,
        avg(days_to_deliver) AS avg_days_to_deliver
    FROM sales_in_context
    GROUP BY GROUPING SETS ((month), (customer_id), (product_id), (order_id), ())
)
SELECT
    grain, month, customer_id, product_id, order_id,
    revenue AS gross_revenue,
    profit AS gross_profit,
    profit / nullif(revenue, 0) AS gross_margin_pct,
    returned / nullif(lines, 0) AS return_rate_pct,
    cancelled / nullif(lines, 0) AS cancellation_rate_pct,
    net_revenue, net_profit, return_cost,
    lines AS items_sold,
    order_count,
    revenue / nullif(order_count, 0) AS avg_order_value,
    avg_days_to_ship, avg_days_to_deliver
FROM totals
