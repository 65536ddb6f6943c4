-- Music sales per day and billing country.
SELECT * EXCLUDE (credited_by)
FROM ${daily_measures}
WHERE channel = 'music'
