-- Null and dangling ids of the thirteen links.
WITH links (table_name, column_name, parent_table) AS (VALUES
    ('film_payment', 'customer_id', 'film_customer'),
    ('film_payment', 'staff_id', 'film_staff'),
    ('film_payment', 'rental_id', 'film_rental'),
    ('film_rental', 'inventory_id', 'film_inventory'),
    ('film_rental', 'customer_id', 'film_customer'),
    ('film_inventory', 'store_id', 'film_store'),
    ('film_staff', 'store_id', 'film_store'),
    ('film_store', 'address_id', 'film_address'),
    ('film_customer', 'address_id', 'film_address'),
    ('film_address', 'city_id', 'film_city'),
    ('film_city', 'country_id', 'film_country'),
    ('music_invoices', 'customer_id', 'music_customers'),
    ('music_invoice_items', 'invoice_id', 'music_invoices')
),
uses (child, column_name, id) AS (
    SELECT 'film_payment', 'customer_id', customer_id FROM film_payment
    UNION ALL SELECT 'film_payment', 'staff_id', staff_id FROM film_payment
    UNION ALL SELECT 'film_payment', 'rental_id', rental_id FROM film_payment
    UNION ALL SELECT 'film_rental', 'inventory_id', inventory_id FROM film_rental
    UNION ALL SELECT 'film_rental', 'customer_id', customer_id FROM film_rental
    UNION ALL SELECT 'film_inventory', 'store_id', store_id FROM film_inventory
    UNION ALL SELECT 'film_staff', 'store_id', store_id FROM film_staff
    UNION ALL SELECT 'film_store', 'address_id', address_id FROM film_store
    UNION ALL SELECT 'film_customer', 'address_id', address_id FROM film_customer
    UNION ALL SELECT 'film_address', 'city_id', city_id FROM film_address
    UNION ALL SELECT 'film_city', 'country_id', country_id FROM film_city
    UNION ALL SELECT 'music_invoices', 'customer_id', customer_id FROM music_invoices
    UNION ALL SELECT 'music_invoice_items', 'invoice_id', invoice_id FROM music_invoice_items
),
known (parent, id) AS (
    SELECT 'film_customer', customer_id FROM film_customer
    UNION ALL SELECT 'film_staff', staff_id FROM film_staff
    UNION ALL SELECT 'film_rental', rental_id FROM film_rental
    UNION ALL SELECT 'film_inventory', inventory_id FROM film_inventory
    UNION ALL SELECT 'film_store', store_id FROM film_store
    UNION ALL SELECT 'film_address', address_id FROM film_address
    UNION ALL SELECT 'film_city', city_id FROM film_city
    UNION ALL SELECT 'film_country', country_id FROM film_country
    UNION ALL SELECT 'music_customers', customer_id FROM music_customers
    UNION ALL SELECT 'music_invoices', invoice_id FROM music_invoices
)
SELECT links.*, count(child) AS row_count,
       count(child) FILTER (WHERE uses.id IS NULL) AS null_links,
       count(uses.id) FILTER (WHERE known.id IS NULL) AS missing_links,
       count(DISTINCT uses.id) FILTER (WHERE known.id IS NULL) AS missing_ids
FROM links
LEFT JOIN uses ON child = table_name AND uses.column_name = links.column_name
LEFT JOIN known ON parent = parent_table AND known.id = uses.id
GROUP BY ALL
