-- Each table gets one extra row that stands for nothing, so that an empty one still shows its columns.
WITH cells AS (
    SELECT 'src_orders' AS table_name, * FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM src_orders UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'src_order_items', * FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM src_order_items UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'src_inventory_items', * FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM src_inventory_items UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'src_events', * FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM src_events UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'src_users', * FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM src_users UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'src_products', * FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM src_products UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'src_distribution_centers', * FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM src_distribution_centers UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE weight)))
), frequencies AS (
    -- Negative zero is the only number that prints unlike one it equals.
    SELECT table_name, column_name, if(content = '-0.0', '0.0', content) AS content, sum(weight) AS n
    FROM cells
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    sum(n)::BIGINT AS row_count,
    (sum(n) FILTER (content IS NULL))::BIGINT AS null_count,
    count(content) AS distinct_count,
    coalesce(max(n) FILTER (content IS NOT NULL), 0)::BIGINT AS top_count,
    count(content) = sum(n) AS is_key
FROM frequencies
GROUP BY table_name, column_name
