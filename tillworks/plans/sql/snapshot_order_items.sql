WITH steps AS (
    (SELECT id, NULL::TIMESTAMPTZ AS changed_at, true AS is_open, status, sale_price FROM src_order_items
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY status NULLS LAST, sale_price NULLS LAST) = 1)
    UNION ALL
    (SELECT id, changed_at, operation IS DISTINCT FROM 'delete', status, sale_price FROM src_order_item_changes
    WHERE changed_at IS NOT NULL AND arrived_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1)
), effective AS (
    SELECT * FROM steps WHERE id IS NOT NULL
    WINDOW line AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    QUALIFY NOT (is_open AND coalesce(lag(is_open) OVER line, false)
        AND status IS NOT DISTINCT FROM lag(status) OVER line
        AND sale_price IS NOT DISTINCT FROM lag(sale_price) OVER line)
)
SELECT
    id AS order_item_id, count(*) FILTER (is_open) OVER line AS version_number, status, sale_price,
    changed_at AS valid_from, lead(changed_at) OVER line AS valid_to
FROM effective
WINDOW line AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
QUALIFY is_open
