WITH findings AS (
    SELECT order_item_id, order_id, unnest([
        CASE WHEN status = 'Returned' AND returned_at IS NULL THEN 'returned_without_time' END,
        CASE WHEN status <> 'Returned' AND returned_at IS NOT NULL THEN 'time_without_returned' END,
        CASE WHEN delivered_at IS NOT NULL AND shipped_at IS NULL THEN 'delivered_unshipped' END,
        CASE WHEN delivered_at < shipped_at THEN 'delivered_before_shipped' END,
        CASE WHEN returned_at < delivered_at THEN 'returned_before_delivered' END,
        CASE WHEN EXISTS (
            FROM stg_orders AS header WHERE header.order_id = line.order_id AND line.shipped_at < header.ordered_at
        ) THEN 'shipped_before_order' END,
        CASE WHEN EXISTS (
            FROM stg_orders AS header WHERE header.order_id = line.order_id AND header.customer_id <> line.customer_id
        ) THEN 'customer_differs' END
    ]) AS finding
    FROM stg_order_items AS line
)
SELECT * FROM findings WHERE finding IS NOT NULL
