-- The customers known 180 days before the last purchase, and whether they bought after that.
SELECT channel, customer_id,
       CAST(cutoff - max(sale_date) FILTER (WHERE sale_date <= cutoff) AS INTEGER) AS recency_days,
       max(sale_date) > cutoff AS returned
FROM (SELECT *, max(sale_date) OVER () - 180 AS cutoff FROM ${purchases})
GROUP BY channel, customer_id, cutoff
HAVING min(sale_date) <= cutoff
