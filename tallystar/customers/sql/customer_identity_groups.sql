-- Every account with the first account that chains of shared emails and phones lead it to.
WITH RECURSIVE members AS (
    SELECT *, {'channel': channel, 'id': customer_id} AS account FROM ${accounts}
),
contacts AS (
    SELECT account, lower(trim(email, ' ')) AS contact FROM members WHERE contains(email, '@')
    UNION ALL
    SELECT account, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM members
    WHERE length(digits) >= 7
),
reached (account, other) AS (
    SELECT account, account FROM members
    UNION
    SELECT reached.account, theirs.account
    FROM reached
    JOIN contacts AS ours ON ours.account = reached.other
    JOIN contacts AS theirs ON theirs.contact = ours.contact
)
SELECT account.channel AS channel, account.id AS customer_id, (min(other)).channel AS group_channel,
       (min(other)).id AS group_customer_id, count(*) AS group_size
FROM reached
GROUP BY account
