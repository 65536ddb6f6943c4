-- Those countries' units by quarter and year, with totals and averages both ways.
WITH sold AS ${sales},
recent AS (
    SELECT list(year ORDER BY year) AS years
    FROM (SELECT DISTINCT year FROM sold ORDER BY year DESC LIMIT 3)
),
summed AS (
    SELECT rank, country, years, coalesce('Q' || quarter, 'Total') AS line_label,
           coalesce(sum(sold.units) FILTER (WHERE year = years[1]), 0) AS units_1,
           coalesce(sum(sold.units) FILTER (WHERE year = years[2]), 0) AS units_2,
           coalesce(sum(sold.units) FILTER (WHERE year = years[3]), 0) AS units_3,
           coalesce(sum(sold.units), 0) AS total,
           round_even(coalesce(sum(sold.units), 0) / len(years), 0) AS average
    FROM sold
    JOIN ${top_countries_by_units} USING (country)
    JOIN recent ON list_contains(years, year)
    GROUP BY rank, country, years, ROLLUP (quarter)
),
lines AS (
    SELECT * FROM summed
    UNION ALL
    SELECT rank, country, years, 'Average',
           round_even(avg(units_1), 0), round_even(avg(units_2), 0),
           round_even(avg(units_3), 0), round_even(avg(total), 0), round_even(avg(average), 0)
    FROM summed
    WHERE line_label <> 'Total'
    GROUP BY rank, country, years
)
SELECT rank, country, line_label, years[1] AS year_1, years[2] AS year_2, years[3] AS year_3,
       CAST(units_1 AS BIGINT) AS units_1,
       CAST(CASE WHEN len(years) >= 2 THEN units_2 END AS BIGINT) AS units_2,
       CAST(CASE WHEN len(years) >= 3 THEN units_3 END AS BIGINT) AS units_3,
       CAST(total AS BIGINT) AS total, CAST(average AS BIGINT) AS average
FROM lines
