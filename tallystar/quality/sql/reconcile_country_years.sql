-- Revenue of the raw tables against that of the sales, for every country and year.
SELECT year, country, booked.revenue AS source_value, loaded.revenue AS mart_value,
       CAST(abs(source_value - mart_value) AS DECIMAL(18, 4)) AS abs_diff,
       if(abs_diff * 20 <= abs(source_value), 'PASS', 'FAIL') AS status
FROM ${source_country_year_revenue} AS booked
FULL JOIN ${country_year_revenue} AS loaded USING (year, country)
