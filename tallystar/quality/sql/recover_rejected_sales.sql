-- The rejected payments and invoices with the day and country that other tables give them.
WITH substitutes AS (
    SELECT DISTINCT 'film' AS channel, payment_id AS source_id,
           CAST(rental_date AS DATE) AS other_day, country AS other_country
    FROM film_payment
    LEFT JOIN film_rental USING (rental_id)
    LEFT JOIN film_inventory USING (inventory_id)
    LEFT JOIN ${store_countries} USING (store_id)
    UNION ALL
    SELECT 'music', invoice_id,
           CASE WHEN regexp_matches(invoice_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 AND invoice_date NOT LIKE '__/__/0000%'
                THEN CAST(try_strptime(left(invoice_date, 10), '%m/%d/%Y') AS DATE) END,
           country
    FROM music_invoices
    LEFT JOIN music_customers USING (customer_id)
)
SELECT *, sale_date IS NOT NULL AND country IS NOT NULL AS recovered
FROM (
    SELECT channel, source_id, outcome AS reason, amount,
           coalesce(sale_date, other_day) AS sale_date,
           coalesce(nullif(country, ''), nullif(other_country, '')) AS country, units
    FROM ${transactions}
    JOIN substitutes USING (channel, source_id)
    WHERE outcome <> 'loaded'
)
