WITH sales AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sales_in_context
    WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention_rate,
    sum(sale_price) AS gross_revenue
FROM sales
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
