-- Control totals of film, music and the order system in one mart.
WITH order_sales AS (
    SELECT 'orders' AS channel, CAST(o_orderdate AS DATE) AS sale_date, n_name AS country, units,
           CASE WHEN isfinite(o_totalprice)
                THEN CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 4)) END AS amount
    FROM orders
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    JOIN (
        SELECT l_orderkey,
               sum(CASE WHEN isfinite(l_quantity) THEN CAST(trunc(l_quantity) AS BIGINT) END)
                   AS units
        FROM lineitem
        GROUP BY ALL
    ) ON l_orderkey = o_orderkey
    WHERE o_orderdate IS NOT NULL AND n_name <> ''
)
SELECT CASE channel WHEN 'film' THEN 1 WHEN 'music' THEN 2 ELSE 3 END AS channel_id, channel,
       CAST(year(sale_date) AS INTEGER) AS year, country, count(DISTINCT sale_date) AS fact_rows,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units
FROM (
    SELECT channel, sale_date, country, units, amount FROM ${sales}
    UNION ALL
    SELECT * FROM order_sales
)
GROUP BY ALL
