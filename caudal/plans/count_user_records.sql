-- What each user owns: profile, ledger rows and chats.
WITH u AS (SELECT user_id FROM profiles UNION SELECT user_id FROM ledger UNION SELECT user_id FROM chat_threads),
t AS (SELECT user_id, COUNT(*) AS n FROM ledger GROUP BY user_id),
c AS (SELECT user_id, COUNT(*) AS n FROM chat_threads GROUP BY user_id)
SELECT u.user_id, u.user_id IN (SELECT user_id FROM profiles) AS has_profile,
       CAST(coalesce(t.n, 0) AS BIGINT) AS n_transactions, CAST(coalesce(c.n, 0) AS BIGINT) AS n_chats
FROM u LEFT JOIN t USING (user_id) LEFT JOIN c USING (user_id)
