-- Payments per year, country of the staff member and country of the rented copy.
SELECT CAST(year(p.payment_date) AS INTEGER) AS year, by_staff.country AS store_country,
       by_stock.country AS stock_country, count(*) AS payments,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18, 4)) AS revenue,
       coalesce(by_staff.country = by_stock.country, false) AS agrees
FROM film_payment AS p
LEFT JOIN film_staff AS e ON e.staff_id = p.staff_id
LEFT JOIN ${store_countries} AS by_staff ON by_staff.store_id = e.store_id
LEFT JOIN film_rental AS r ON r.rental_id = p.rental_id
LEFT JOIN film_inventory AS i ON i.inventory_id = r.inventory_id
LEFT JOIN ${store_countries} AS by_stock ON by_stock.store_id = i.store_id
GROUP BY ALL
