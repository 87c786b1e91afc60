WITH winners AS (
    SELECT * FROM src_order_item_changes
    WHERE id IS NOT NULL AND changed_at IS NOT NULL AND arrived_at < TIMESTAMPTZ '2025-08-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM src_order_items ANTI JOIN winners USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, arrived_at, operation) FROM winners WHERE operation IS DISTINCT FROM 'delete'
