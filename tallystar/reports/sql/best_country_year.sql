-- The country and year with the highest revenue.
SELECT *
FROM ${country_year_revenue}
ORDER BY revenue DESC, country, year
LIMIT 1
