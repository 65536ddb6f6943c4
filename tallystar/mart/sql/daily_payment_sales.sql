-- Film sales per day and country of the staff member's store.
SELECT * EXCLUDE (credited_by)
FROM ${daily_measures}
WHERE channel = 'film' AND credited_by = 'staff'
