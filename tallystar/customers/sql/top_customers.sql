-- The ten customers who spend most per channel and home country.
SELECT channel, country,
       CAST(row_number() OVER (PARTITION BY channel, country ORDER BY spend DESC, customer_id)
            AS INTEGER) AS rank,
       customer_id, spend, purchases, last_day
FROM ${customer_habits}
JOIN ${homes} USING (channel, customer_id)
WHERE country <> ''
QUALIFY rank <= 10
