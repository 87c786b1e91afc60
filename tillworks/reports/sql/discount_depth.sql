SELECT
    category,
    brand,
    count(*) AS items_sold,
    count(*) FILTER (sale_price < retail_price) AS discounted_items,
    sum(retail_price) AS list_value,
    sum(retail_price - sale_price) AS discount_value,
    discount_value / list_value AS discount_depth
FROM sales_in_context
WHERE sale_price IS NOT NULL AND retail_price > 0
GROUP BY category, brand
