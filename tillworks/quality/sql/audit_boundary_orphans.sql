WITH orphans AS (
    SELECT
        id AS order_item_id,
        order_id,
        created_at AS item_created_at,
        (SELECT max(o.created_at) FROM src_orders AS o WHERE o.order_id = line.order_id) AS order_created_at
    FROM src_order_items AS line
    ANTI JOIN raw_orders USING (order_id)
    WHERE line.created_at >= $cutoff
)
SELECT
    *,
    CASE
        WHEN order_created_at IS NOT NULL THEN 'boundary'
        WHEN order_id IS NULL THEN 'no_key'
        ELSE 'no_dated_parent'
    END AS cause
FROM orphans
