WITH asked AS (
    SELECT user_id FROM src_erasure_requests WHERE user_id IS NOT NULL
), cells AS (
    SELECT 'raw_users' AS table_name, id AS row_id, id AS customer_id, NULL AS uri, id IN (FROM asked) AS erased,
        [id::VARCHAR, traffic_source, created_at::VARCHAR] AS kept,
        [first_name, last_name, email, gender, age::VARCHAR, street_address, city, state, country, postal_code,
            latitude::VARCHAR, longitude::VARCHAR] AS personal
    FROM raw_users
    UNION ALL
    SELECT 'raw_orders', order_id, user_id, NULL, user_id IN (FROM asked),
        [order_id::VARCHAR, user_id::VARCHAR, status, created_at::VARCHAR, shipped_at::VARCHAR,
            delivered_at::VARCHAR, returned_at::VARCHAR, num_of_item::VARCHAR],
        [gender]
    FROM raw_orders
    UNION ALL
    SELECT 'raw_events', id, user_id, uri,
        user_id IN (FROM asked) OR user_id IS NULL AND session_id IN (
            SELECT session_id FROM raw_events SEMI JOIN asked USING (user_id) WHERE session_id <> ''),
        [id::VARCHAR, user_id::VARCHAR, session_id, sequence_number::VARCHAR, event_type, uri, browser,
            traffic_source, created_at::VARCHAR],
        [ip_address, city, state, postal_code]
    FROM raw_events
)
SELECT
    table_name, row_id, customer_id,
    list_count(kept) + CASE WHEN erased THEN 0 ELSE list_count(personal) END AS filled_columns,
    CASE WHEN erased THEN regexp_extract(uri, '^[^?#]*') ELSE uri END AS uri
FROM cells
