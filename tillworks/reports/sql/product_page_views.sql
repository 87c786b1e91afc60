SELECT *, try_cast(regexp_extract(uri, '[0-9]+') AS BIGINT) AS product_id
FROM stg_events
WHERE event_type = 'product' AND regexp_full_match(uri, '(?s)/product/[0-9]{1,18}([?#].*)?')
