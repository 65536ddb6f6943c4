-- Sales per channel, country of the sale and home country of its customer.
SELECT channel, sold.country AS sale_country, nullif(home.country, '') AS home_country,
       count(*) AS sale_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue,
       count(DISTINCT customer_id) AS num_customers
FROM ${sales} AS sold
LEFT JOIN ${homes} AS home USING (channel, customer_id)
GROUP BY ALL
