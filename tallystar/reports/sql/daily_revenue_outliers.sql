-- Days more than five median deviations from their quarter's median. Eight decimals keep halves.
WITH days AS (
    SELECT *, date_trunc('quarter', sale_date) AS period FROM ${daily_revenue}
),
centred AS (
    SELECT *, median(CAST(revenue AS DECIMAL(28, 8))) OVER (PARTITION BY channel, period) AS middle
    FROM days
),
spread AS (
    SELECT *, median(abs(revenue - middle)) OVER (PARTITION BY channel, period) AS deviation
    FROM centred
)
SELECT channel, sale_date, revenue, CAST(middle AS DOUBLE) AS median_revenue,
       CAST(deviation AS DOUBLE) AS median_deviation
FROM spread
WHERE abs(revenue - middle) > 5 * deviation
