WITH lines AS (
    SELECT
        sale_price,
        CASE
            WHEN (order_id IN (SELECT order_id FROM src_orders)) IS NOT TRUE THEN 'no_order'
            WHEN (order_id IN (SELECT order_id FROM raw_orders)) IS NOT TRUE THEN 'order_out_of_scope'
            WHEN (created_at < $as_of) IS NOT TRUE THEN 'line_not_past'
            WHEN (order_id IN (SELECT order_id FROM stg_orders)) IS NOT TRUE THEN 'future_order'
            ELSE 'in_fact'
        END AS outcome,
        (SELECT count(*) FROM stg_orders AS header WHERE header.order_id = line.order_id) AS headers,
        (SELECT count(*) FROM raw_inventory_items AS unit WHERE unit.id = line.inventory_item_id) AS units
    FROM src_order_items AS line
), entries AS (
    SELECT outcome, sale_price, 0 AS copy FROM lines
    UNION ALL
    SELECT 'extra_copy', sale_price, unnest(range(1, headers * greatest(units, 1))) FROM lines WHERE outcome = 'in_fact'
), outcomes (outcome) AS (
    VALUES ('no_order'), ('order_out_of_scope'), ('line_not_past'), ('future_order'), ('in_fact'), ('extra_copy')
)
SELECT outcome, count(copy) AS line_count, coalesce(sum(sale_price), 0) AS revenue
FROM outcomes
LEFT JOIN entries USING (outcome)
GROUP BY outcome
