WITH sales AS (
    SELECT
        month, category, product_id,
        round(sum(sale_price::DECIMAL(38, 10)), 2)::DOUBLE AS net_revenue,
        count(*) AS kept_items
    FROM sales_in_context
    WHERE kept AND product_id IS NOT NULL AND sale_price IS NOT NULL
    GROUP BY month, category, product_id
)
SELECT
    month,
    category,
    row_number() OVER (PARTITION BY month, category ORDER BY net_revenue DESC, product_id) AS sales_rank,
    product_id, net_revenue, kept_items
FROM sales
QUALIFY sales_rank <= 5
