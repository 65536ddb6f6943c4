-- Scores from 1 to 5 by the share of the channel's customers that are strictly worse.
SELECT * EXCLUDE (last_day),
       CAST(1 + 5 * (rank() OVER (peers ORDER BY recency_days DESC) - 1) // count(*) OVER peers
            AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (peers ORDER BY purchases) - 1) // count(*) OVER peers
            AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (peers ORDER BY spend) - 1) // count(*) OVER peers
            AS INTEGER) AS spend_score
FROM ${customer_habits}
WINDOW peers AS (PARTITION BY channel)
