SELECT
    * EXCLUDE (first_name, last_name, email, street_address) RENAME (id AS customer_id, created_at AS customer_since),
    sha256(email) AS email_hash
FROM raw_users
