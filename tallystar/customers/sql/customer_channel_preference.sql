-- Accounts and spend per email address in both channels.
SELECT *,
       CASE WHEN film_spend > music_spend THEN 'film'
            WHEN music_spend > film_spend THEN 'music'
            ELSE 'neither' END AS preference
FROM (
    SELECT lower(trim(email, ' ')) AS email_key,
           count(DISTINCT customer_id) FILTER (WHERE channel = 'film') AS film_accounts,
           count(DISTINCT customer_id) FILTER (WHERE channel = 'music') AS music_accounts,
           CAST(coalesce(sum(amount) FILTER (WHERE channel = 'film'), 0) AS DECIMAL(18, 4))
               AS film_spend,
           CAST(coalesce(sum(amount) FILTER (WHERE channel = 'music'), 0) AS DECIMAL(18, 4))
               AS music_spend
    FROM ${accounts}
    LEFT JOIN ${purchases} USING (channel, customer_id)
    WHERE contains(email, '@')
    GROUP BY ALL
)
