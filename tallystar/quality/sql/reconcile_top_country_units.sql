-- The top country by units in the latest year's first quarter, on both sides.
WITH latest AS (
    SELECT max(year) AS year FROM ${sales}
),
winners AS (
    SELECT side, country, CAST(coalesce(sum(units), 0) AS BIGINT) AS value
    FROM (
        SELECT 'source' AS side, sale_date, country, units FROM ${stock_payments}
        UNION ALL
        SELECT 'source', sale_date, billing_country, quantity
        FROM ${dated_invoices}
        JOIN music_invoice_items USING (invoice_id)
        UNION ALL
        SELECT 'mart', sale_date, country, units FROM ${sales}
    )
    WHERE year(sale_date) = (FROM latest) AND month(sale_date) <= 3 AND country IS NOT NULL
    GROUP BY side, country
    QUALIFY row_number() OVER (PARTITION BY side ORDER BY value DESC, country) = 1
)
SELECT year, booked.country AS source_country, booked.value AS source_value,
       loaded.country AS mart_country, loaded.value AS mart_value,
       abs(source_value - mart_value) AS abs_diff,
       if(upper(source_country) = upper(mart_country) AND abs_diff <= 1, 'PASS', 'FAIL') AS status
FROM latest
LEFT JOIN winners AS booked ON booked.side = 'source'
LEFT JOIN winners AS loaded ON loaded.side = 'mart'
