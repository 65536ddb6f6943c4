-- All markets ranked by revenue, with their share.
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, country) AS INTEGER) AS rank, *,
       CAST(total_revenue AS DOUBLE) / nullif(sum(total_revenue) OVER (), 0) AS share
FROM (
    SELECT country,
           CAST(coalesce(sum(amount) FILTER (WHERE channel = 'film'), 0) AS DECIMAL(18, 4))
               AS film_revenue,
           CAST(coalesce(sum(amount) FILTER (WHERE channel = 'music'), 0) AS DECIMAL(18, 4))
               AS music_revenue,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS total_revenue,
           CAST(coalesce(sum(units), 0) AS BIGINT) AS units
    FROM ${sales}
    GROUP BY ALL
)
