WITH pauses AS (
    SELECT *, event_at > lag(event_at) OVER (PARTITION BY customer_id ORDER BY event_at) + INTERVAL 30 MINUTE AS paused
    FROM stg_events
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_id ORDER BY event_at) AS visit FROM pauses
)
SELECT
    customer_id,
    min(event_at) AS started_at,
    max(event_at) AS ended_at,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_events
FROM numbered
GROUP BY customer_id, visit
