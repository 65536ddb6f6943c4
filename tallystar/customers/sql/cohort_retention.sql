-- Customers by the quarter of their first purchase, followed through later quarters.
WITH aged AS (
    SELECT *, min(sale_date) OVER (PARTITION BY channel, customer_id) AS first_day,
           year(first_day) || 'Q' || quarter(first_day) AS cohort
    FROM ${purchases}
    WHERE sale_date IS NOT NULL
),
cohorts AS (
    SELECT channel, cohort, count(DISTINCT customer_id) AS cohort_size FROM aged GROUP BY ALL
)
SELECT channel, cohort,
       CAST(date_diff('quarter', first_day, sale_date) AS INTEGER) AS quarters_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue
FROM aged
JOIN cohorts USING (channel, cohort)
GROUP BY channel, cohort, quarters_since, cohort_size
