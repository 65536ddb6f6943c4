-- Staffed payments plus all invoices against all sales.
SELECT *, CAST(abs(source_value - mart_value) AS DECIMAL(18, 4)) AS abs_diff,
       if(abs_diff <= 0.01, 'PASS', 'FAIL') AS status
FROM (
    SELECT CAST(sum(source_value) AS DECIMAL(18, 4)) AS source_value,
           CAST(sum(mart_value) AS DECIMAL(18, 4)) AS mart_value
    FROM ${reconcile_channel_revenue}
    WHERE source_scope = 'staffed' OR channel = 'music'
)
