-- The year with the highest revenue.
SELECT year, CAST(sum(amount) AS DECIMAL(18, 4)) AS revenue
FROM ${sales}
WHERE amount IS NOT NULL
GROUP BY ALL
ORDER BY revenue DESC, year
LIMIT 1
