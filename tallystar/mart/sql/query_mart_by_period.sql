-- Sales per country in January to March of the latest year.
SELECT year, country, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue,
       count(DISTINCT sale_date) AS days
FROM ${sales}
WHERE year = (SELECT max(year) FROM ${sales}) AND month BETWEEN 1 AND 3
GROUP BY ALL
