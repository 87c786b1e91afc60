WITH cost_partners AS (
    SELECT (SELECT count(*) FROM raw_inventory_items AS unit WHERE unit.id = line.inventory_item_id) AS partners
    FROM stg_order_items AS line
), order_partners AS (
    SELECT (SELECT count(*) FROM stg_orders AS header WHERE header.order_id = line.order_id) AS partners
    FROM int_order_items_costed AS line
), joins (step_name, rows_in, rows_out, dropped_rows, multiplied_rows) AS (
    SELECT 'cost', count(*), (SELECT count(*) FROM int_order_items_costed), 0, count(*) FILTER (partners > 1)
    FROM cost_partners
    UNION ALL
    SELECT
        'order', count(*), (SELECT count(*) FROM fct_order_items),
        count(*) FILTER (partners = 0), count(*) FILTER (partners > 1)
    FROM order_partners
)
SELECT *, dropped_rows = 0 AND multiplied_rows = 0 AS grain_kept FROM joins
