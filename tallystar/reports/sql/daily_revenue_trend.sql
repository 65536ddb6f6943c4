-- Each channel's days without gaps, with a 28-day mean and the year's revenue so far.
WITH sold AS ${daily_revenue},
calendar AS (
    SELECT channel,
           CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE)
               AS sale_date
    FROM sold
    GROUP BY channel
),
series AS (
    SELECT channel, sale_date, CAST(coalesce(revenue, 0) AS DECIMAL(18, 4)) AS revenue
    FROM calendar
    LEFT JOIN sold USING (channel, sale_date)
)
SELECT *,
       CAST(avg(revenue) OVER (PARTITION BY channel ORDER BY sale_date ROWS 27 PRECEDING) AS DOUBLE)
           AS moving_average,
       CAST(sum(revenue) OVER (PARTITION BY channel, year(sale_date) ORDER BY sale_date)
            AS DECIMAL(18, 4)) AS year_to_date
FROM series
