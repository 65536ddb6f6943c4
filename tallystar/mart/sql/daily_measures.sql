-- The seven sales measures per day, country and channel, with film credited by staff or by stock.
-- Means are rounded in whole numbers of ten-thousandths, because avg() would pass through a double.
WITH sums AS (
    SELECT credited_by, sale_date, country, channel,
           sum(amount) AS revenue, CAST(sum(amount) * 10000 AS HUGEINT) AS exact_revenue,
           nullif(count(amount), 0) AS priced, sum(units) AS total_units,
           nullif(count(units), 0) AS counted, count(DISTINCT customer_id) AS num_customers,
           min(units) AS min_units, max(units) AS max_units
    FROM (
        SELECT 'staff' AS credited_by, * FROM ${transactions} WHERE broken_link IS NULL
        UNION ALL BY NAME
        SELECT 'stock' AS credited_by, * FROM ${stock_payments}
    )
    GROUP BY ALL
),
means AS (
    SELECT *,
           sign(exact_revenue) * ((abs(exact_revenue) + 50 * priced) // (100 * priced))
               AS revenue_cents,
           sign(total_units) * ((200 * abs(total_units) + counted) // (2 * counted)) AS unit_cents
    FROM sums
)
SELECT credited_by, sale_date, country, channel,
       CAST(revenue AS DECIMAL(18, 4)) AS total_revenue,
       CAST(CAST(revenue_cents AS BIGINT) * 0.01 AS DECIMAL(18, 2)) AS average_revenue,
       CAST(total_units AS BIGINT) AS total_units,
       CAST(CAST(if(channel = 'film', revenue_cents, unit_cents) AS BIGINT) * 0.01
            AS DECIMAL(18, 2)) AS average_units,
       num_customers, min_units, max_units
FROM means
