SELECT
    distribution_center_id,
    country,
    count(*) AS delivered_items,
    avg(days_to_deliver) AS avg_days,
    list_sort(list(days_to_deliver))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(days_to_deliver))[(9 * count(*) + 9) // 10] AS p90_days
FROM sales_in_context
WHERE days_to_deliver IS NOT NULL
GROUP BY distribution_center_id, country
