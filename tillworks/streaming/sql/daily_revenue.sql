SELECT
    order_date,
    count(*) AS items_sold,
    count(*) FILTER (is_returned) AS returned_items,
    count(*) FILTER (is_cancelled) AS cancelled_items,
    sum(sale_price) AS gross_revenue,
    sum(gross_profit) AS gross_profit,
    sum(sale_price) FILTER (NOT (is_returned OR is_cancelled)) AS net_revenue
FROM fct_order_items
GROUP BY order_date
