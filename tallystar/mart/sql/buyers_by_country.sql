-- Registered customers who have bought, per channel and home country.
SELECT channel, country, count(DISTINCT customer_id) AS num_customers
FROM ${purchases}
JOIN ${homes} USING (channel, customer_id)
GROUP BY ALL
