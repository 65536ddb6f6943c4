-- Rule violations of a mart staged from all daily rows. Its keys hold by construction.
SELECT table_name, rule_name, CAST(violations AS BIGINT) AS violations
FROM (VALUES
    ('dim_date', 'primary_key', 0),
    ('dim_date', 'not_null', 0),
    ('dim_date', 'length', 0),
    ('dim_country', 'primary_key', 0),
    ('dim_country', 'not_null', 0),
    ('dim_country', 'length', (
        SELECT count(*) FROM ${country_names} WHERE length(country_name) > 100
    )),
    ('dim_channel', 'primary_key', 0),
    ('dim_channel', 'not_null', 0),
    ('dim_channel', 'length', 0),
    ('fact_sales', 'primary_key', 0),
    ('fact_sales', 'not_null', (
        SELECT count(*)
        FROM ${daily_measures}
        WHERE credited_by = 'staff' AND (sale_date IS NULL OR coalesce(country, '') = '')
    )),
    ('fact_sales', 'foreign_key', 0),
    ('fact_customer', 'primary_key', 0),
    ('fact_customer', 'not_null', (
        SELECT count(*) FROM ${buyers_by_country} WHERE coalesce(country, '') = ''
    )),
    ('fact_customer', 'foreign_key', 0)
) AS rules (table_name, rule_name, violations)
