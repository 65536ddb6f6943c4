-- The five largest markets by calendar quarter, with the mean of the four quarters.
SELECT CAST(row_number() OVER (ORDER BY coalesce(sum(amount), 0) DESC, country) AS INTEGER) AS rank,
       country,
       CAST(coalesce(sum(amount) FILTER (WHERE quarter = 1), 0) AS DECIMAL(18, 4)) AS q1,
       CAST(coalesce(sum(amount) FILTER (WHERE quarter = 2), 0) AS DECIMAL(18, 4)) AS q2,
       CAST(coalesce(sum(amount) FILTER (WHERE quarter = 3), 0) AS DECIMAL(18, 4)) AS q3,
       CAST(coalesce(sum(amount) FILTER (WHERE quarter = 4), 0) AS DECIMAL(18, 4)) AS q4,
       CAST(round_even(coalesce(sum(amount), 0) / 4, 0) AS BIGINT) AS average
FROM ${sales}
GROUP BY country
QUALIFY rank <= 5
