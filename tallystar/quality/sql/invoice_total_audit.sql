-- The invoices whose total is not backed by their lines.
SELECT *,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN total IS NULL THEN 'no_total'
            WHEN total - lines_value > 0.01 THEN 'over'
            WHEN lines_value - total > 0.01 THEN 'under' END AS finding
FROM (
    SELECT invoice_id, total, count(invoice_line_id) AS line_count,
           CAST(coalesce(sum(unit_price * quantity), 0) AS DECIMAL(18, 4)) AS lines_value
    FROM music_invoices
    LEFT JOIN music_invoice_items USING (invoice_id)
    GROUP BY ALL
)
WHERE finding IS NOT NULL
