-- The known revenue of every year and country in the raw tables, with film credited by stock.
SELECT CAST(year(sale_date) AS INTEGER) AS year, country,
       CAST(sum(amount) AS DECIMAL(18, 4)) AS revenue
FROM (
    SELECT sale_date, country, amount FROM ${stock_payments}
    UNION ALL
    SELECT sale_date, billing_country, total FROM ${dated_invoices}
)
WHERE sale_date IS NOT NULL AND country IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
