-- Each channel's revenue per quarter with sales, on one time axis.
SELECT channel, year, quarter, year || 'Q' || quarter AS label,
       CAST(dense_rank() OVER (ORDER BY year, quarter) AS INTEGER) AS period_order,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 4)) AS revenue
FROM ${sales}
GROUP BY channel, year, quarter
