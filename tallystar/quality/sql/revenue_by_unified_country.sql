-- Yearly sales per channel and country key, with the aliases of the USA applied.
SELECT if(typed_key IN ('united states', 'u.s.a.'), 'usa', typed_key) AS country_key, channel, year,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       count(DISTINCT customer_id) AS num_customers
FROM (SELECT *, lower(nfc_normalize(trim(country, ' '))) AS typed_key FROM ${sales})
WHERE typed_key <> ''
GROUP BY ALL
