WITH activity AS (
    SELECT product_id, 'view' AS kind, nullif(session_id, '') AS session_id FROM product_page_views
    UNION ALL
    SELECT product_id, 'sale', NULL FROM fct_order_items WHERE product_id IS NOT NULL
)
SELECT
    product_id,
    count(*) FILTER (kind = 'view') AS view_count,
    count(DISTINCT session_id) AS viewing_sessions,
    count(*) FILTER (kind = 'sale') AS items_sold,
    items_sold / nullif(viewing_sessions, 0) AS items_per_session
FROM activity
GROUP BY product_id
