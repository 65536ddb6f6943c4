-- Units per country and channel in the three latest years, with the channel's share.
SELECT *, units / nullif(sum(units) OVER (PARTITION BY country, year), 0) AS channel_share
FROM (
    SELECT country, year, channel, CAST(coalesce(sum(units), 0) AS BIGINT) AS units
    FROM ${sales}
    WHERE year IN (SELECT DISTINCT year FROM ${sales} ORDER BY year DESC LIMIT 3)
    GROUP BY ALL
)
