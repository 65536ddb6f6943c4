-- The best country and year of the raw tables against that of the sales.
WITH booked AS (
    SELECT * FROM ${source_country_year_revenue} ORDER BY revenue DESC, country, year LIMIT 1
)
SELECT booked.year AS source_year, booked.country AS source_country, booked.revenue AS source_value,
       loaded.year AS mart_year, loaded.country AS mart_country, loaded.revenue AS mart_value,
       CAST(abs(source_value - mart_value) AS DECIMAL(18, 4)) AS abs_diff,
       if(source_year = mart_year AND source_country = mart_country
          AND abs_diff * 20 <= abs(source_value), 'PASS', 'FAIL') AS status
FROM (SELECT 1)
LEFT JOIN booked ON true
LEFT JOIN ${best_country_year} AS loaded ON true
