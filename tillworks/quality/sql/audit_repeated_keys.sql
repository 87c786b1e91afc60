WITH keys (table_name, copies, versions) AS (
    SELECT 'src_orders', count(order_id), count(DISTINCT t) FROM src_orders AS t GROUP BY order_id
    UNION ALL SELECT 'src_order_items', count(id), count(DISTINCT t) FROM src_order_items AS t GROUP BY id
    UNION ALL SELECT 'src_inventory_items', count(id), count(DISTINCT t) FROM src_inventory_items AS t GROUP BY id
    UNION ALL SELECT 'src_events', count(id), count(DISTINCT t) FROM src_events AS t GROUP BY id
    UNION ALL SELECT 'src_users', count(id), count(DISTINCT t) FROM src_users AS t GROUP BY id
    UNION ALL SELECT 'src_products', count(id), count(DISTINCT t) FROM src_products AS t GROUP BY id
    UNION ALL
    SELECT 'src_distribution_centers', count(id), count(DISTINCT t) FROM src_distribution_centers AS t GROUP BY id
)
SELECT
    table_name,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (copies > 1 AND versions > 1) AS conflicting_keys,
    coalesce(sum(copies - versions) FILTER (copies > 1), 0)::BIGINT AS exact_copies
FROM (SELECT replace(table_name, 'raw_', 'src_') AS table_name FROM audit_row_counts)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
