WITH buyers AS (
    SELECT
        customer_id,
        $as_of::DATE - max(order_date) AS recency_days,
        count(DISTINCT order_id) AS order_count,
        round(coalesce(sum(sale_price::DECIMAL(38, 10)), 0), 2)::DOUBLE AS net_revenue
    FROM filter_kept_items
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER () AS monetary_score
FROM buyers
