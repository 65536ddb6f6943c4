-- Every column of both systems with its position, kind, row count and null count.
WITH filled AS (
    UNPIVOT (
        SELECT 'film_payment' AS t, count(*) AS n, count(COLUMNS(*)) FROM film_payment
        UNION ALL BY NAME
        SELECT 'film_rental' AS t, count(*) AS n, count(COLUMNS(*)) FROM film_rental
        UNION ALL BY NAME
        SELECT 'film_inventory' AS t, count(*) AS n, count(COLUMNS(*)) FROM film_inventory
        UNION ALL BY NAME
        SELECT 'film_customer' AS t, count(*) AS n, count(COLUMNS(*)) FROM film_customer
        UNION ALL BY NAME
        SELECT 'film_address' AS t, count(*) AS n, count(COLUMNS(*)) FROM film_address
        UNION ALL BY NAME
        SELECT 'film_staff' AS t, count(*) AS n, count(COLUMNS(*)) FROM film_staff
        UNION ALL BY NAME
        SELECT 'film_store' AS t, count(*) AS n, count(COLUMNS(*)) FROM film_store
        UNION ALL BY NAME
        SELECT 'film_city' AS t, count(*) AS n, count(COLUMNS(*)) FROM film_city
        UNION ALL BY NAME
        SELECT 'film_country' AS t, count(*) AS n, count(COLUMNS(*)) FROM film_country
        UNION ALL BY NAME
        SELECT 'music_invoices' AS t, count(*) AS n, count(COLUMNS(*)) FROM music_invoices
        UNION ALL BY NAME
        SELECT 'music_invoice_items' AS t, count(*) AS n, count(COLUMNS(*)) FROM music_invoice_items
        UNION ALL BY NAME
        SELECT 'music_customers' AS t, count(*) AS n, count(COLUMNS(*)) FROM music_customers
    ) ON COLUMNS(* EXCLUDE (t, n))
)
SELECT split_part(t, '_', 1) AS source, t AS table_name, c.column_name,
       CAST(c.ordinal_position AS INTEGER) AS ordinal,
       CASE WHEN c.data_type LIKE 'DECIMAL%' THEN 'decimal'
            WHEN c.data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            WHEN c.data_type = 'VARCHAR' THEN 'text'
            ELSE 'integer' END AS kind,
       n AS row_count, n - value AS null_count
FROM filled
JOIN information_schema.columns AS c ON c.table_name = t AND c.column_name = name
