-- Each customer's dated purchases: how recent, how many and how much.
SELECT channel, customer_id,
       CAST(max(max(sale_date)) OVER () - max(sale_date) AS INTEGER) AS recency_days,
       count(*) AS purchases, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS spend,
       max(sale_date) AS last_day
FROM ${purchases}
WHERE sale_date IS NOT NULL
GROUP BY channel, customer_id
