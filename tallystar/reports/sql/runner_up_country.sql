-- The second country in the year of the best country and year.
SELECT *
FROM ${country_year_revenue}
WHERE year = (SELECT year FROM ${best_country_year})
ORDER BY revenue DESC, country
LIMIT 1 OFFSET 1
