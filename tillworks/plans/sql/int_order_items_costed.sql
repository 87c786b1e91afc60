SELECT
    line.* EXCLUDE (customer_id, ordered_at, shipped_at, delivered_at, returned_at),
    unit.cost AS product_cost,
    line.ordered_at AS item_created_at,
    shipped_at, delivered_at, returned_at
FROM stg_order_items AS line
LEFT JOIN raw_inventory_items AS unit ON unit.id = line.inventory_item_id
