-- The payments and invoices that the mart cannot take, with the first reason.
SELECT channel, source_id, outcome AS reason, amount
FROM ${transactions}
WHERE outcome <> 'loaded'
