-- The payments and invoices that name a customer, whatever their day.
SELECT 'film' AS channel, customer_id, CAST(payment_date AS DATE) AS sale_date, amount
FROM film_payment
WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'music', customer_id, sale_date, total
FROM ${dated_invoices}
WHERE customer_id IS NOT NULL
