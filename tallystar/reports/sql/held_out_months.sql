-- The latest six months of every market that sold before them, and its mean of the year before.
WITH sold AS (
    SELECT *, date_trunc('month', max(sale_date) OVER ()) - INTERVAL 5 MONTH AS first_month
    FROM ${sales}
),
markets AS (
    SELECT channel, country, first_month,
           coalesce(sum(amount) FILTER (WHERE sale_date >= first_month - INTERVAL 1 YEAR), 0)
               AS last_year
    FROM sold
    WHERE sale_date < first_month
    GROUP BY ALL
),
months AS (
    SELECT *, CAST(first_month + to_months(CAST(n AS INTEGER)) AS DATE) AS month_start
    FROM markets, range(6) AS steps (n)
),
actuals AS (
    SELECT channel, country, CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
           sum(amount) AS revenue
    FROM sold
    GROUP BY ALL
)
SELECT channel, country, month_start, CAST(coalesce(revenue, 0) AS DECIMAL(18, 4)) AS actual,
       CAST(last_year AS DOUBLE) / 12 AS baseline
FROM months
LEFT JOIN actuals USING (channel, country, month_start)
