-- The sales facts of a full load, by day, country and channel.
SELECT * EXCLUDE (credited_by)
FROM ${daily_measures}
WHERE credited_by = 'staff' AND sale_date IS NOT NULL AND country <> ''
