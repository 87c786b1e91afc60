WITH RECURSIVE shared AS (
    SELECT 'email ' || email AS token, id FROM src_users WHERE email <> '' AND id IS NOT NULL
    UNION
    SELECT 'session ' || session_id, customer_id
    FROM stg_events
    WHERE session_id <> '' AND customer_id IN (SELECT id FROM src_users)
), links AS (
    SELECT DISTINCT one.id AS here, other.id AS there FROM shared AS one JOIN shared AS other USING (token)
), reachable (customer_id, reached) AS (
    SELECT id, id FROM src_users WHERE id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
