SELECT
    month,
    count(days_to_ship) AS shipped_items,
    count(days_to_deliver) AS delivered_items,
    avg(days_to_ship) AS avg_days_to_ship,
    avg(days_to_deliver) AS avg_days_to_deliver,
    avg(days_to_ship) FILTER (kept) AS kept_avg_days_to_ship,
    avg(days_to_deliver) FILTER (kept) AS kept_avg_days_to_deliver
FROM sales_in_context
GROUP BY month
