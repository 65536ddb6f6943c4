-- Film sales per day and country of the store that owns the copy.
SELECT * EXCLUDE (credited_by)
FROM ${daily_measures}
WHERE credited_by = 'stock'
