SELECT
    date_trunc('month', received_at)::DATE AS received_month,
    category,
    count(*) AS units_received,
    count(sold_at) AS units_sold,
    units_sold / units_received AS sell_through_rate,
    avg(sold_at::DATE - received_at::DATE) AS avg_days_to_sell
FROM stg_inventory_items
LEFT JOIN dim_products USING (product_id)
GROUP BY received_month, category
