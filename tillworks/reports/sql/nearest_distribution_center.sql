WITH distances AS (
    SELECT
        customer_id,
        center.id AS distribution_center_id,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(center.latitude - home.latitude) / 2) ** 2
            + cos(radians(home.latitude)) * cos(radians(center.latitude))
                * sin(radians(center.longitude - home.longitude) / 2) ** 2
        ))) AS distance_km
    FROM dim_customers AS home
    JOIN src_distribution_centers AS center
        ON center.id IS NOT NULL
        AND abs(center.latitude) <= 90 AND abs(center.longitude) <= 180
        AND abs(home.latitude) <= 90 AND abs(home.longitude) <= 180
)
SELECT customer_id, distribution_center_id, distance_km
FROM dim_customers
LEFT JOIN distances USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance_km, distribution_center_id) = 1
