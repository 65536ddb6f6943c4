-- The verdicts of the five standard checks.
SELECT check_name, source_year, source_country,
       CAST(source_value AS DECIMAL(18, 4)) AS source_value,
       mart_year, mart_country, CAST(mart_value AS DECIMAL(18, 4)) AS mart_value,
       CAST(abs_diff AS DECIMAL(18, 4)) AS abs_diff, status
FROM (
    SELECT 'customer_count' AS check_name, * FROM ${reconcile_customer_count}
    UNION ALL BY NAME
    SELECT 'total_revenue' AS check_name, * FROM ${reconcile_total_revenue}
    UNION ALL BY NAME
    SELECT 'film_revenue' AS check_name, * EXCLUDE (status)
    FROM ${reconcile_channel_revenue}
    WHERE source_scope = 'staffed'
    UNION ALL BY NAME
    SELECT 'top_country_year' AS check_name, * FROM ${reconcile_top_country_year}
    UNION ALL BY NAME
    SELECT 'top_country_units' AS check_name, year AS source_year, year AS mart_year, *
    FROM ${reconcile_top_country_units}
)
