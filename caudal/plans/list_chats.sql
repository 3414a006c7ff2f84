-- Each user's chats newest first, with message count and a preview of the last message.
WITH m AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, text FROM chat_messages),
s AS (SELECT conv_id, COUNT(*) AS n, arg_max(text, turn) FILTER (WHERE text IS NOT NULL) AS last_text FROM m GROUP BY conv_id)
SELECT t.user_id, CAST(row_number() OVER (PARTITION BY t.user_id ORDER BY t.ts DESC, t.conv_id) AS INTEGER) AS rank,
       t.conv_id, t.title, t.ts, CAST(coalesce(s.n, 0) AS BIGINT) AS n_messages, left(s.last_text, 80) AS preview
FROM chat_threads t LEFT JOIN s USING (conv_id)
