SELECT month, items_sold, gross_revenue, gross_margin_pct, return_rate_pct, cancellation_rate_pct
FROM metrics_by_month
