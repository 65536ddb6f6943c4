-- The three countries with the most units in the three latest years.
SELECT CAST(row_number() OVER (ORDER BY units DESC, country) AS INTEGER) AS rank, *
FROM (
    SELECT country, CAST(coalesce(sum(units), 0) AS BIGINT) AS units
    FROM ${sales}
    WHERE year IN (SELECT DISTINCT year FROM ${sales} ORDER BY year DESC LIMIT 3)
    GROUP BY ALL
)
QUALIFY rank <= 3
