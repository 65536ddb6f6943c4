-- Sixteen subtotals with exact means and distinct customers.
SELECT channel, country, year, quarter, month, count(*) AS sale_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CAST(CAST(sign(sum(amount)) * (
           (CAST(abs(sum(amount)) * 10000 AS HUGEINT) + 50 * count(amount))
           // nullif(100 * count(amount), 0)
       ) AS BIGINT) * 0.01 AS DECIMAL(18, 2)) AS average_revenue,
       count(DISTINCT customer) AS num_customers
FROM (SELECT *, channel || customer_id AS customer FROM ${sales})
GROUP BY CUBE (channel, country), ROLLUP (year, quarter, month)
HAVING count(*) > 0
