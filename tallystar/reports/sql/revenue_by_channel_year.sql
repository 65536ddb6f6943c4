-- Every channel's revenue in every year that either channel sold in.
WITH sold AS ${sales}
SELECT channel, years.year,
       CAST(coalesce(sum(amount) FILTER (WHERE sold.year = years.year), 0) AS DECIMAL(18, 4))
           AS revenue,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS channel_total
FROM sold, (SELECT DISTINCT year FROM sold) AS years
GROUP BY ALL
