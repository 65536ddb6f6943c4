-- Invoices with their day, which is null unless invoice_date starts with a real YYYY-MM-DD date.
SELECT *,
       CASE WHEN regexp_matches(invoice_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND invoice_date NOT LIKE '0000%'
            THEN TRY_CAST(left(invoice_date, 10) AS DATE) END AS sale_date
FROM music_invoices
