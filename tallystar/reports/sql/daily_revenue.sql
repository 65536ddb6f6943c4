-- Each channel's revenue on every day with sales.
SELECT channel, sale_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue
FROM ${sales}
GROUP BY ALL
