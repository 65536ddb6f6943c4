-- The home country of the registered customers. Its name may be null or empty.
SELECT 'film' AS channel, customer_id, country
FROM film_customer
JOIN ${address_countries} USING (address_id)
UNION ALL
SELECT 'music', customer_id, country
FROM music_customers
