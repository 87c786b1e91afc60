SELECT
    month,
    category,
    count(*) AS items_sold,
    count(*) FILTER (NOT kept) AS erased_items,
    erased_items / items_sold AS erased_share,
    sum(sale_price) FILTER (NOT kept) AS erased_revenue,
    sum(gross_profit) FILTER (NOT kept) AS erased_profit
FROM sales_in_context
GROUP BY month, category
