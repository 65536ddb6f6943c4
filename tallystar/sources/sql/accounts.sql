-- The registered customers of both systems.
SELECT 'film' AS channel, customer_id, email, phone FROM film_customer
UNION ALL
SELECT 'music', customer_id, email, phone FROM music_customers
