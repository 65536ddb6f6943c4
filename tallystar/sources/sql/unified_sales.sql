-- All sales of both systems in one shape.
SELECT channel, source_id, sale_date, country, customer_id, amount, units
FROM ${sales}
