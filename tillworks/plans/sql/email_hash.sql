SELECT id AS customer_id, sha256(email) AS email_hash FROM src_users
