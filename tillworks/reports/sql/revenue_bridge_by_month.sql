WITH months AS (
    SELECT unnest(range(date_trunc('month', $cutoff) + INTERVAL 1 MONTH, $as_of, INTERVAL 1 MONTH))::DATE AS month
), products AS (
    SELECT
        month,
        count(*) FILTER (order_date < month) AS n0, sum(sale_price) FILTER (order_date < month) AS r0,
        count(*) FILTER (order_date >= month) AS n1, sum(sale_price) FILTER (order_date >= month) AS r1,
        n0 > 0 AND n1 > 0 AS continues
    FROM months
    JOIN fct_order_items ON order_date >= month - INTERVAL 1 MONTH AND order_date < month + INTERVAL 1 MONTH
    WHERE sale_price IS NOT NULL
    GROUP BY month, product_id
), amounts AS (
    SELECT
        month, sum(r0) AS previous_revenue, sum(r1) AS gross_revenue,
        sum(n1 - n0) FILTER (continues) * sum(r0) FILTER (continues) / sum(n0) FILTER (continues) AS volume_effect,
        sum(n1 * r0 / n0 - r0) FILTER (continues) - volume_effect AS mix_effect,
        sum(n1 * (r1 / n1 - r0 / n0)) FILTER (continues) AS price_effect,
        sum(r1) FILTER (NOT continues) AS new_effect,
        -sum(r0) FILTER (NOT continues) AS lost_effect
    FROM months LEFT JOIN products USING (month)
    GROUP BY month
)
SELECT month, CASE WHEN abs(COLUMNS('.*_.*')) > 0.000001 THEN COLUMNS('.*_.*') ELSE 0 END FROM amounts
