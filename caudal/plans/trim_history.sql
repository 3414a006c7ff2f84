-- Each conversation's last eight distinct messages.
WITH m AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_messages),
r AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS rn FROM m)
SELECT conv_id, turn, role, text FROM r WHERE rn <= 8
