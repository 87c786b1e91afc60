SELECT * EXCLUDE (ip_address) RENAME (id AS event_id, user_id AS customer_id, created_at AS event_at)
FROM raw_events
WHERE created_at < $as_of
