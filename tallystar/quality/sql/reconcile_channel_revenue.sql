-- Each channel's revenue in its source against its sales.
WITH booked AS (
    SELECT 'film' AS channel, 'all' AS source_scope, sum(amount) AS amount FROM film_payment
    UNION ALL
    SELECT 'film', 'staffed', sum(amount) FROM film_payment WHERE staff_id IS NOT NULL
    UNION ALL
    SELECT 'music', 'all', sum(total) FROM music_invoices
),
loaded AS (
    SELECT channel, sum(amount) AS amount FROM ${sales} GROUP BY ALL
)
SELECT channel, source_scope,
       CAST(coalesce(booked.amount, 0) AS DECIMAL(18, 4)) AS source_value,
       CAST(coalesce(loaded.amount, 0) AS DECIMAL(18, 4)) AS mart_value,
       CAST(abs(source_value - mart_value) AS DECIMAL(18, 4)) AS abs_diff,
       if(abs_diff <= 0.01, 'PASS', 'FAIL') AS status
FROM booked
LEFT JOIN loaded USING (channel)
