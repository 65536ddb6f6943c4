-- Growth over the previous quarter and the previous year, with empty quarters as 0.
WITH quarters AS (
    SELECT channel, CAST(year(sale_date) AS INTEGER) AS year,
           CAST(quarter(sale_date) AS INTEGER) AS quarter,
           CAST(sum(revenue) AS DECIMAL(18, 4)) AS revenue
    FROM ${daily_revenue_trend}
    GROUP BY ALL
)
SELECT now.*,
       CAST(now.revenue - q.revenue AS DOUBLE) / nullif(abs(q.revenue), 0) AS quarter_growth,
       CAST(now.revenue - y.revenue AS DOUBLE) / nullif(abs(y.revenue), 0) AS year_growth
FROM quarters AS now
LEFT JOIN quarters AS q
       ON q.channel = now.channel AND q.year * 4 + q.quarter = now.year * 4 + now.quarter - 1
LEFT JOIN quarters AS y
       ON y.channel = now.channel AND y.year = now.year - 1 AND y.quarter = now.quarter
