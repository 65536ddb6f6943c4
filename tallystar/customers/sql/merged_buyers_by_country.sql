-- Buyers per home country, and the groups whose first buyer lives there.
SELECT country, count(*) AS accounts, count(*) FILTER (WHERE place = 1) AS people
FROM (
    SELECT country,
           row_number() OVER (
               PARTITION BY group_channel, group_customer_id ORDER BY channel, customer_id
           ) AS place
    FROM ${homes}
    JOIN (SELECT DISTINCT channel, customer_id FROM ${purchases}) USING (channel, customer_id)
    JOIN ${customer_identity_groups} USING (channel, customer_id)
    WHERE country <> ''
)
GROUP BY ALL
