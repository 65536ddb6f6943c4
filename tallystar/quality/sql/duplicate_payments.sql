-- Sets of payments with the same customer, rental, amount and instant.
SELECT min(payment_id) AS first_payment_id, customer_id, rental_id, amount, payment_date,
       count(*) AS row_count, count(DISTINCT payment_id) AS id_count,
       CAST(amount * (count(*) - 1) AS DECIMAL(18, 4)) AS excess_amount
FROM film_payment
WHERE customer_id IS NOT NULL AND rental_id IS NOT NULL
  AND amount IS NOT NULL AND payment_date IS NOT NULL
GROUP BY customer_id, rental_id, amount, payment_date
HAVING count(*) > 1
