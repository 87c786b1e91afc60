SELECT
    grouping(month, category, country) AS rolled_up,
    month, category, country,
    count(*) AS items_sold,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(sale_price) AS gross_revenue,
    sum(sale_price) FILTER (kept) AS net_revenue,
    sum(gross_profit) / nullif(gross_revenue, 0) AS gross_margin_pct
FROM sales_in_context
GROUP BY CUBE (month, category, country)
HAVING count(*) > 0
