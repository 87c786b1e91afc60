WITH winners AS (
    SELECT * FROM src_order_changes
    WHERE order_id IS NOT NULL AND changed_at IS NOT NULL AND arrived_at < TIMESTAMPTZ '2025-08-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM src_orders ANTI JOIN winners USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, arrived_at, operation) FROM winners WHERE operation IS DISTINCT FROM 'delete'
