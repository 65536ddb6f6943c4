-- The first and last year with a sale.
SELECT min(year) AS start_year, max(year) AS end_year
FROM ${sales}
