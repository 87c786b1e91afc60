WITH stock AS (
    SELECT
        product_id,
        count(*) AS units_on_hand,
        coalesce(sum(cost), 0) AS stock_value,
        max($as_of::DATE - received_at::DATE) AS oldest_age_days,
        count(*) FILTER ($as_of::DATE - received_at::DATE > 180) AS aged_units
    FROM stg_inventory_items
    WHERE received_at < $as_of AND (sold_at IS NULL OR sold_at >= $as_of)
    GROUP BY product_id
), recent AS (
    SELECT product_id, count(*) AS sold
    FROM stg_inventory_items
    WHERE sold_at >= $as_of - INTERVAL 90 DAY AND sold_at < $as_of
    GROUP BY product_id
)
SELECT stock.*, coalesce(sold, 0) AS units_sold_90d, 90 * units_on_hand / sold AS days_of_cover
FROM stock
LEFT JOIN recent ON recent.product_id IS NOT DISTINCT FROM stock.product_id
