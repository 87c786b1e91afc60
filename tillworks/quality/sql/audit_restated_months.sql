WITH sides AS (
    SELECT 'before' AS side, * FROM fct_order_items
    UNION ALL SELECT 'after', * FROM refresh_fact_changed_rows
    UNION ALL SELECT 'removed', * FROM (FROM fct_order_items EXCEPT ALL FROM refresh_fact_changed_rows)
    UNION ALL SELECT 'added', * FROM (FROM refresh_fact_changed_rows EXCEPT ALL FROM fct_order_items)
)
SELECT
    date_trunc('month', order_date)::DATE AS month,
    count(*) FILTER (side = 'before') - count(*) FILTER (side = 'removed') AS unchanged_rows,
    count(*) FILTER (side = 'removed') AS removed_rows,
    count(*) FILTER (side = 'added') AS added_rows,
    sum(sale_price) FILTER (side = 'before' AND NOT is_returned AND NOT is_cancelled) AS net_revenue_before,
    sum(sale_price) FILTER (side = 'after' AND NOT is_returned AND NOT is_cancelled) AS net_revenue_after,
    sum(gross_profit) FILTER (side = 'before' AND NOT is_returned AND NOT is_cancelled) AS net_profit_before,
    sum(gross_profit) FILTER (side = 'after' AND NOT is_returned AND NOT is_cancelled) AS net_profit_after,
    bool_or(side = 'before') AND bool_or(side IN ('removed', 'added')) AS is_restated
FROM sides
GROUP BY month
