-- The conversations that open no longer one, in ChatML. Of equal ones, the smallest id stays.
WITH chats AS (
    SELECT conv_id,
           count(*) AS n_turns,
           string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), ''
                      ORDER BY turn) AS text
    FROM conversations
    GROUP BY conv_id
)
SELECT *
FROM chats
WHERE NOT EXISTS (
    SELECT 1
    FROM chats AS other
    WHERE starts_with(other.text, chats.text)
      AND (other.n_turns > chats.n_turns OR other.conv_id < chats.conv_id)
)
