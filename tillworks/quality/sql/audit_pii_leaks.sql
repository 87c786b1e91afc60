WITH flagged AS (
    SELECT
        id AS event_id,
        created_at AS event_at,
        EXISTS (
            FROM src_users AS account
            WHERE account.id = visit.user_id AND email <> '' AND contains(lower(visit.uri), lower(email))
        ) AS leaks_email,
        (ip_address <> '' AND contains(lower(uri), lower(ip_address))) IS TRUE AS leaks_ip
    FROM raw_events AS visit
    WHERE created_at < $as_of
)
SELECT * FROM flagged WHERE leaks_email OR leaks_ip
