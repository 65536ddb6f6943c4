-- The country of every address that leads to one. Its name may be null or empty.
SELECT address_id, country
FROM film_address
JOIN film_city USING (city_id)
JOIN film_country USING (country_id)
