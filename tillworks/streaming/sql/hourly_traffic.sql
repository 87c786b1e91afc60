SELECT
    date_trunc('hour', event_at) AS hour_start,
    traffic_source,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'cart') AS cart_events,
    count(*) FILTER (event_type = 'purchase') AS purchase_events
FROM (SELECT DISTINCT event_id, event_at, event_type, traffic_source FROM stg_events)
GROUP BY hour_start, traffic_source
