-- The days on which film sales are more than a cent off the payments.
SELECT *, CAST(round_even(source_value - mart_value, 2) AS DECIMAL(18, 2)) AS diff
FROM (
    SELECT sale_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS source_value
    FROM ${transactions}
    WHERE channel = 'film' AND sale_date IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT sale_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS mart_value
    FROM ${sales}
    WHERE channel = 'film'
    GROUP BY ALL
) USING (sale_date)
WHERE mart_value IS NULL OR abs(diff) > 0.01
