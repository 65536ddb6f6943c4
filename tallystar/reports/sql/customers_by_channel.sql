-- The five countries with the most buyers, by channel.
SELECT CAST(row_number() OVER (ORDER BY sum(num_customers) DESC, country) AS INTEGER) AS rank,
       country,
       CAST(coalesce(sum(num_customers) FILTER (WHERE channel = 'film'), 0) AS BIGINT) AS film,
       CAST(coalesce(sum(num_customers) FILTER (WHERE channel = 'music'), 0) AS BIGINT) AS music,
       CAST(sum(num_customers) AS BIGINT) AS total
FROM ${buyers_by_country}
WHERE country <> ''
GROUP BY country
QUALIFY rank <= 5
