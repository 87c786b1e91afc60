SELECT
    date_trunc('month', started_at)::DATE AS month,
    traffic_source,
    count(*) AS session_count,
    count(*) FILTER (has_purchase) AS purchase_sessions,
    purchase_sessions / session_count AS conversion_rate
FROM fct_sessions
GROUP BY month, traffic_source
