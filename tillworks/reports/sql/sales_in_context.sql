-- The revenue fact with the month, outcome and attributes that the reports group by.
SELECT
    sale.*,
    date_trunc('month', order_date)::DATE AS month,
    NOT (is_returned OR is_cancelled) AS kept,
    category, brand, retail_price, distribution_center_id, country
FROM fct_order_items AS sale
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_customers USING (customer_id)
