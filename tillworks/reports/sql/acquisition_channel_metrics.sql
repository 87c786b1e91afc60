SELECT
    traffic_source,
    count(DISTINCT customer.customer_id) AS customer_count,
    count(DISTINCT customer.customer_id) FILTER (order_id IS NOT NULL) AS buyer_count,
    buyer_count / nullif(customer_count, 0) AS buyer_rate,
    count(DISTINCT order_id) AS order_count,
    sum(sale_price) AS gross_revenue,
    sum(sale_price) FILTER (kept) AS net_revenue,
    sum(gross_profit) FILTER (kept) AS net_profit
FROM dim_customers AS customer
FULL JOIN sales_in_context AS sale ON sale.customer_id = customer.customer_id
GROUP BY traffic_source
