-- Customers registered in the USA against the buyers there.
SELECT 'USA' AS country, *, abs(source_value - mart_value) AS abs_diff,
       abs_diff / nullif(source_value, 0) AS rel_diff,
       if(abs_diff * 10 <= source_value, 'PASS', 'FAIL') AS status
FROM (
    SELECT (SELECT count(*) FROM ${homes} WHERE country = 'USA') AS source_value,
           CAST(coalesce(sum(num_customers), 0) AS BIGINT) AS mart_value
    FROM ${buyers_by_country}
    WHERE country = 'USA'
)
