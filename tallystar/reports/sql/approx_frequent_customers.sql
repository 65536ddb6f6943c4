-- The customers with at least 0.5% of their channel's purchases.
SELECT channel, customer_id, count(*) AS approx_purchases,
       CAST(sum(count(*)) OVER (PARTITION BY channel) AS BIGINT) AS channel_purchases
FROM ${purchases}
GROUP BY channel, customer_id
QUALIFY approx_purchases * 200 >= channel_purchases
