-- The payments and invoices that the mart takes.
SELECT * EXCLUDE (broken_link, outcome),
       CAST(year(sale_date) AS INTEGER) AS year,
       CAST(quarter(sale_date) AS INTEGER) AS quarter,
       CAST(month(sale_date) AS INTEGER) AS month
FROM ${transactions}
WHERE outcome = 'loaded'
