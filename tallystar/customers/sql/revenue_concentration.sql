-- The share of each year's revenue that its highest-spending customers bring.
WITH spends AS (
    SELECT channel, CAST(year(sale_date) AS INTEGER) AS year, customer_id, sum(amount) AS spend
    FROM ${purchases}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
    HAVING spend > 0
),
ranked AS (
    SELECT *, count(*) OVER peers AS n, sum(spend) OVER peers AS total,
           row_number() OVER (peers ORDER BY spend DESC, customer_id) AS place,
           sum(spend) OVER (peers ORDER BY spend DESC, customer_id) AS so_far
    FROM spends
    WINDOW peers AS (PARTITION BY channel, year)
)
SELECT channel, year, count(*) AS customers, CAST(sum(spend) AS DECIMAL(18, 4)) AS revenue,
       CAST(sum(spend) FILTER (WHERE place <= (n + 99) // 100) AS DOUBLE) / sum(spend)
           AS top_1_share,
       CAST(sum(spend) FILTER (WHERE place <= (n + 9) // 10) AS DOUBLE) / sum(spend)
           AS top_10_share,
       min(place) FILTER (WHERE 2 * so_far >= total) AS customers_for_half
FROM ranked
GROUP BY ALL
