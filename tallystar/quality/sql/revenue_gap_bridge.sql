-- Rows and revenue per channel and outcome.
SELECT channel, outcome, count(*) AS row_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue
FROM ${transactions}
GROUP BY ALL
