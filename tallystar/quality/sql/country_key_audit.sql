-- Every spelling of a country, where it is used, and the most used spelling with its key.
SELECT *, count(*) OVER (PARTITION BY match_key) AS variants,
       first(spelling) OVER (
           PARTITION BY match_key ORDER BY film_rows + customer_rows + invoice_rows DESC, spelling
       ) AS preferred
FROM (
    SELECT spelling, lower(nfc_normalize(trim(spelling, ' '))) AS match_key,
           count(*) FILTER (WHERE origin = 'film') AS film_rows,
           count(*) FILTER (WHERE origin = 'customer') AS customer_rows,
           count(*) FILTER (WHERE origin = 'invoice') AS invoice_rows
    FROM (
        SELECT 'film' AS origin, country AS spelling FROM film_country
        UNION ALL
        SELECT 'customer', country FROM music_customers
        UNION ALL
        SELECT 'invoice', billing_country FROM music_invoices
    )
    WHERE spelling IS NOT NULL
    GROUP BY spelling
)
