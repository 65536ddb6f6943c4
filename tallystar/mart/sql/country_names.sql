-- The members of the country dimension.
SELECT country AS country_name FROM ${sales}
UNION
SELECT country FROM ${buyers_by_country} WHERE country <> ''
