-- The five largest markets that sold in one of the two latest years.
WITH sold AS ${sales},
years AS (
    SELECT max(year) AS latest_year,
           max(year) FILTER (WHERE year < (SELECT max(year) FROM sold)) AS previous_year
    FROM sold
),
markets AS (
    SELECT country, previous_year,
           CASE WHEN previous_year IS NOT NULL THEN
               CAST(coalesce(sum(amount) FILTER (WHERE year = previous_year), 0) AS DECIMAL(18, 4))
           END AS previous_revenue,
           latest_year,
           CAST(coalesce(sum(amount) FILTER (WHERE year = latest_year), 0) AS DECIMAL(18, 4))
               AS latest_revenue,
           CAST(sum(amount) AS DECIMAL(18, 4)) AS total_revenue
    FROM sold, years
    WHERE amount IS NOT NULL
    GROUP BY country, previous_year, latest_year
    HAVING bool_or(year IN (previous_year, latest_year))
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, country) AS INTEGER) AS rank, *
FROM markets
QUALIFY rank <= 5
