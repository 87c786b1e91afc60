SELECT * FROM stg_users
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_since DESC NULLS LAST,
        gender, age, city, state, country, postal_code, latitude, longitude, traffic_source, email_hash
) = 1
