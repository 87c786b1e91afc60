WITH lines AS (
    SELECT
        date_trunc('month', ordered_at)::DATE AS month,
        CASE
            WHEN inventory_item_id IN (SELECT id FROM raw_inventory_items WHERE cost IS NOT NULL) THEN 'costed'
            WHEN inventory_item_id IN (SELECT id FROM raw_inventory_items) THEN 'null_cost'
            WHEN inventory_item_id IN (SELECT id FROM src_inventory_items) THEN 'unit_out_of_scope'
            ELSE 'no_unit'
        END AS cost_state,
        sale_price
    FROM stg_order_items
)
SELECT
    month,
    cost_state,
    count(*) AS line_count,
    sum(sale_price) AS revenue,
    sum(sale_price) / nullif(sum(sum(sale_price)) OVER (PARTITION BY month), 0) AS revenue_share
FROM lines
GROUP BY month, cost_state
