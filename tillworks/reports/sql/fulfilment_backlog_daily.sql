WITH lines AS (
    SELECT
        ordered_at::DATE AS ordered,
        coalesce(shipped_at::DATE, 'infinity') AS shipped,
        coalesce(delivered_at::DATE, 'infinity') AS delivered
    FROM stg_order_items
    WHERE status IS DISTINCT FROM 'Cancelled'
)
SELECT
    calendar_date AS backlog_date,
    count(*) FILTER (shipped > calendar_date) AS awaiting_shipment,
    count(*) FILTER (shipped <= calendar_date) AS in_transit
FROM calendar
LEFT JOIN lines ON ordered <= calendar_date AND delivered > calendar_date
GROUP BY calendar_date
