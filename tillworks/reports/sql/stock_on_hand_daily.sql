WITH stays AS (
    SELECT distribution_center_id, unit.cost, received_at::DATE AS came, coalesce(sold_at::DATE, 'infinity') AS went
    FROM stg_inventory_items AS unit
    LEFT JOIN dim_products USING (product_id)
)
SELECT
    distribution_center_id,
    calendar_date AS stock_date,
    count(*) AS units_on_hand,
    coalesce(sum(cost), 0) AS stock_value
FROM stays
JOIN calendar ON came <= calendar_date AND calendar_date < went
GROUP BY distribution_center_id, calendar_date
