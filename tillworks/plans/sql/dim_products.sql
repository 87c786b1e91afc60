SELECT
    *,
    (SELECT min(name) FROM src_distribution_centers WHERE id = distribution_center_id) AS distribution_center_name
FROM stg_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_name, brand, category, department, sku, cost, retail_price, distribution_center_id
) = 1
