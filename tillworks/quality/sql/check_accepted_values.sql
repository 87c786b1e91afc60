SELECT model, status, count(*) AS occurrences
FROM (
    SELECT 'stg_order_items' AS model, status FROM stg_order_items
    UNION ALL SELECT 'fct_order_items', status FROM fct_order_items
)
WHERE status NOT IN ('Processing', 'Shipped', 'Complete', 'Returned', 'Cancelled')
GROUP BY ALL
