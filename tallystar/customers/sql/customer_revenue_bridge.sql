-- Each year's revenue against the year before, by what happened to each customer.
WITH spend AS (
    SELECT channel, customer_id, CAST(year(sale_date) AS INTEGER) AS year,
           coalesce(sum(amount), 0) AS amount
    FROM ${purchases}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, min(year) OVER (PARTITION BY channel, customer_id) AS first_year
    FROM spend
    FULL JOIN (SELECT channel, customer_id, year + 1 AS year, amount AS previous FROM spend)
        USING (channel, customer_id, year)
)
SELECT channel, year,
       CASE WHEN amount IS NULL THEN 'lost' WHEN year = first_year THEN 'new'
            WHEN previous IS NULL THEN 'returned' WHEN amount > previous THEN 'grown'
            WHEN amount < previous THEN 'shrunk' ELSE 'steady' END AS movement,
       count(*) AS customers,
       CAST(coalesce(sum(previous), 0) AS DECIMAL(18, 4)) AS previous_revenue,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue,
       CAST(revenue - previous_revenue AS DECIMAL(18, 4)) AS revenue_change
FROM compared
WHERE year <= (SELECT max(year) FROM spend WHERE spend.channel = compared.channel)
GROUP BY channel, year, movement
