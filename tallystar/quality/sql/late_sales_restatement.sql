-- Each month's sales, and the part of them that was written in a later month.
SELECT channel, year, month, count(*) AS sale_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue,
       count(*) FILTER (WHERE late) AS late_count,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DECIMAL(18, 4)) AS late_revenue,
       CAST(max(CAST(last_update AS DATE) - sale_date) FILTER (WHERE late) AS INTEGER)
           AS max_delay_days
FROM (SELECT *, date_diff('month', sale_date, CAST(last_update AS DATE)) > 0 AS late FROM ${sales})
GROUP BY ALL
