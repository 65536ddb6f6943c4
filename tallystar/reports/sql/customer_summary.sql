-- The three countries with the most buyers, and the totals over all countries.
SELECT CAST(row_number() OVER (ORDER BY customers DESC, country) AS INTEGER) AS rank, *,
       CAST(sum(customers) OVER () AS BIGINT) AS total_customers, count(*) OVER () AS country_count
FROM (
    SELECT country, CAST(sum(num_customers) AS BIGINT) AS customers
    FROM ${buyers_by_country}
    WHERE country <> ''
    GROUP BY ALL
)
QUALIFY rank <= 3
