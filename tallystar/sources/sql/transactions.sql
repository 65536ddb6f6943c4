-- Every payment and invoice in one shape, with the outcome of trying to load it.
SELECT *,
       CASE WHEN broken_link IS NOT NULL THEN broken_link
            WHEN sale_date IS NULL THEN 'no_day'
            WHEN coalesce(country, '') = '' THEN 'no_country_name'
            ELSE 'loaded' END AS outcome
FROM (
    SELECT 'film' AS channel, p.payment_id AS source_id, CAST(p.payment_date AS DATE) AS sale_date,
           s.country, p.customer_id, p.amount, CAST(1 AS BIGINT) AS units, p.last_update,
           CASE WHEN e.staff_id IS NULL THEN 'no_staff'
                WHEN s.store_id IS NULL THEN 'no_store_country' END AS broken_link
    FROM film_payment AS p
    LEFT JOIN film_staff AS e ON e.staff_id = p.staff_id
    LEFT JOIN ${store_countries} AS s ON s.store_id = e.store_id
    UNION ALL
    SELECT 'music', i.invoice_id, i.sale_date, i.billing_country, i.customer_id, i.total, l.units,
           i.last_update, CASE WHEN l.invoice_id IS NULL THEN 'no_lines' END
    FROM ${dated_invoices} AS i
    LEFT JOIN (
        SELECT invoice_id, CAST(sum(quantity) AS BIGINT) AS units
        FROM music_invoice_items
        GROUP BY invoice_id
    ) AS l ON l.invoice_id = i.invoice_id
)
