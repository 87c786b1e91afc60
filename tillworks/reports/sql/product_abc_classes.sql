WITH sales AS (
    SELECT product_id, round(sum(sale_price::DECIMAL(38, 10)), 2) AS revenue
    FROM fct_order_items
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS total
    FROM sales
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT
    product_id,
    revenue::DOUBLE AS gross_revenue,
    revenue_rank,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN so_far - revenue < 0.80 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
