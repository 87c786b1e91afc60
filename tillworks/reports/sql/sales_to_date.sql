WITH days AS (
    SELECT
        calendar_date,
        count(*) FILTER (order_date = calendar_date) AS items_sold,
        coalesce(sum(sale_price) FILTER (order_date = calendar_date), 0) AS gross_revenue,
        count(DISTINCT customer_id) AS customers_28d
    FROM calendar
    LEFT JOIN fct_order_items ON order_date BETWEEN calendar_date - 27 AND calendar_date
    GROUP BY calendar_date
)
SELECT
    calendar_date,
    isodow(calendar_date) AS iso_weekday,
    items_sold,
    gross_revenue,
    sum(gross_revenue) OVER (PARTITION BY last_day(calendar_date) ORDER BY calendar_date) AS month_to_date_revenue,
    sum(gross_revenue) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date) AS year_to_date_revenue,
    customers_28d
FROM days
