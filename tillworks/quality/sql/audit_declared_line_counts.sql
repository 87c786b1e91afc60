SELECT DISTINCT
    order_id,
    item_count AS declared_lines,
    (SELECT count(*) FROM src_order_items AS line WHERE line.order_id = header.order_id) AS loaded_lines,
    (SELECT count(DISTINCT line) FROM src_order_items AS line WHERE line.order_id = header.order_id) AS distinct_lines
FROM stg_orders AS header
WHERE order_id IS NOT NULL AND declared_lines <> distinct_lines
