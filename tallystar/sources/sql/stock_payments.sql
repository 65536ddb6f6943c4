-- Payments with the country of the store that owns the rented copy.
SELECT 'film' AS channel, CAST(p.payment_date AS DATE) AS sale_date, s.country, p.customer_id,
       p.amount, CAST(1 AS BIGINT) AS units
FROM film_payment AS p
JOIN film_rental AS r ON r.rental_id = p.rental_id
JOIN film_inventory AS i ON i.inventory_id = r.inventory_id
JOIN ${store_countries} AS s ON s.store_id = i.store_id
