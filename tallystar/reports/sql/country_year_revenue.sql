-- The known revenue of every year and country.
SELECT year, country, CAST(sum(amount) AS DECIMAL(18, 4)) AS revenue
FROM ${sales}
WHERE amount IS NOT NULL
GROUP BY ALL
