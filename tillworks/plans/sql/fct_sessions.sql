WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY session_id ORDER BY sequence_number, event_at, event_id, traffic_source, browser, uri
    ) AS place
    FROM stg_events
    WHERE session_id <> ''
)
SELECT
    session_id,
    first(customer_id ORDER BY event_at DESC, customer_id) FILTER (customer_id IS NOT NULL) AS customer_id,
    min(event_at) AS started_at,
    max(event_at) AS ended_at,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'product') AS product_views,
    count(*) FILTER (event_type = 'cart') > 0 AS has_cart,
    count(*) FILTER (event_type = 'purchase') > 0 AS has_purchase,
    min(traffic_source) FILTER (place = 1) AS traffic_source,
    min(browser) FILTER (place = 1) AS browser,
    min(uri) FILTER (place = 1) AS landing_uri
FROM numbered
GROUP BY session_id
