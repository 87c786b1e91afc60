WITH viewing AS (
    SELECT session_id, min(sequence_number) AS viewed_at FROM stg_events WHERE event_type = 'product' GROUP BY ALL
), carting AS (
    SELECT session_id, min(sequence_number) AS carted_at
    FROM stg_events JOIN viewing USING (session_id)
    WHERE event_type = 'cart' AND sequence_number > viewed_at
    GROUP BY ALL
), buying AS (
    SELECT session_id, min(sequence_number) AS purchased_at
    FROM stg_events JOIN carting USING (session_id)
    WHERE event_type = 'purchase' AND sequence_number > carted_at
    GROUP BY ALL
)
SELECT
    date_trunc('month', started_at)::DATE AS month,
    count(*) AS session_count,
    count(viewed_at) AS viewed,
    count(carted_at) AS carted,
    count(purchased_at) AS purchased
FROM fct_sessions
LEFT JOIN viewing USING (session_id)
LEFT JOIN carting USING (session_id)
LEFT JOIN buying USING (session_id)
GROUP BY month
