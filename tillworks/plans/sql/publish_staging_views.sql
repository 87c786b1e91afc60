WITH filled AS (
    SELECT 'stg_orders' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_orders
    UNION ALL BY NAME
    SELECT 'stg_order_items' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_order_items
    UNION ALL BY NAME
    SELECT 'stg_inventory_items' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_inventory_items
    UNION ALL BY NAME
    SELECT 'stg_events' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_events
    UNION ALL BY NAME
    SELECT 'stg_users' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_users
    UNION ALL BY NAME
    SELECT 'stg_products' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_products
    UNION ALL BY NAME
    SELECT 'stg_distribution_centers' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM stg_distribution_centers
)
SELECT view_name, column_name, row_count, filled_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (view_name, row_count)) INTO NAME column_name VALUE filled_count)
