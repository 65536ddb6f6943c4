-- The row count and control total of every output of a whole run.
SELECT stage, output_name, row_count, CAST(control_total AS DECIMAL(18, 4)) AS control_total
FROM (
    SELECT 'create' AS stage, 'dim_channel' AS output_name, 2 AS row_count, NULL AS control_total
    UNION ALL
    SELECT 'load', 'dim_date', count(*), NULL FROM ${dim_date}
    UNION ALL
    SELECT 'load', 'dim_country', count(*), NULL FROM ${country_names}
    UNION ALL
    SELECT 'load', 'fact_sales', count(*), coalesce(sum(total_revenue), 0) FROM ${load_sales_mart}
    UNION ALL
    SELECT 'load', 'fact_customer', count(*), coalesce(sum(num_customers), 0)
    FROM ${buyers_by_country}
    WHERE country <> ''
    UNION ALL
    SELECT 'report', 'report_cells', count(*), coalesce(sum(amount), 0) FROM ${business_report}
    UNION ALL
    SELECT 'reconcile', 'verdicts', count(*), count(*) FILTER (WHERE status = 'FAIL')
    FROM ${reconcile_mart}
)
