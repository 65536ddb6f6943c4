-- Every number of the report's five tables, exact and as shown.
WITH cells AS (
    SELECT 'top_countries_recent_years' AS section, country AS row_label, '' AS line_label,
           unnest([CAST(previous_year AS VARCHAR), CAST(latest_year AS VARCHAR), 'Total'])
               AS column_label,
           unnest([previous_revenue, latest_revenue, total_revenue]) AS amount
    FROM ${top_countries_recent_years}
    UNION ALL
    SELECT 'quarterly_revenue_by_country', country, '', unnest(['Q1', 'Q2', 'Q3', 'Q4', 'Average']),
           unnest([q1, q2, q3, q4, average])
    FROM ${quarterly_revenue_by_country}
    UNION ALL
    SELECT 'customers_by_channel', country, '', unnest(['Film', 'Music', 'Total']),
           unnest([film, music, total])
    FROM ${customers_by_channel}
    UNION ALL
    SELECT DISTINCT 'revenue_by_channel_year', channel, '',
           unnest([CAST(year AS VARCHAR), 'Total']), unnest([revenue, channel_total])
    FROM ${revenue_by_channel_year}
    UNION ALL
    SELECT 'units_crosstab', country, line_label,
           unnest(CAST([year_1, year_2, year_3] AS VARCHAR[]) || ['Total', 'Average']),
           unnest([units_1, units_2, units_3, total, average])
    FROM ${units_crosstab}
)
SELECT section, row_label, line_label, column_label, CAST(amount AS DECIMAL(18, 4)) AS amount,
       if(section = 'top_countries_recent_years', '$', '')
           || format('{:,}', CAST(round_even(amount, 0) AS BIGINT)) AS cell
FROM cells
WHERE column_label IS NOT NULL
