-- The days with a sale, numbered in calendar order.
SELECT CAST(row_number() OVER (ORDER BY sale_date) AS INTEGER) AS date_id, sale_date AS date_val,
       CAST(day(sale_date) AS INTEGER) AS day, month, quarter, year,
       monthname(sale_date) AS month_name
FROM (SELECT DISTINCT sale_date, month, quarter, year FROM ${sales})
