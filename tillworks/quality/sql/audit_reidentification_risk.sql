WITH alike AS (SELECT count(*) AS group_size FROM dim_customers GROUP BY gender, age, country, postal_code)
SELECT
    group_size,
    count(*) AS group_count,
    sum(group_size)::BIGINT AS customer_count,
    sum(sum(group_size)) OVER (ORDER BY group_size) / sum(sum(group_size)) OVER () AS cumulative_share
FROM alike
GROUP BY group_size
