SELECT
    order_id,
    count(*) AS items_sold,
    sum(sale_price) AS gross_revenue,
    sum(sale_price) FILTER (NOT (is_returned OR is_cancelled)) AS net_revenue,
    min(loaded_as_of) AS inserted_as_of,
    max(loaded_as_of) AS updated_as_of
FROM refresh_fact_incremental
GROUP BY order_id
