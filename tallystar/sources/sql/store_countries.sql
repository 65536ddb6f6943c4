-- The country of every store that leads to one.
SELECT store_id, country
FROM film_store
JOIN ${address_countries} USING (address_id)
