-- Outcome of every identity move, with the moved account's ledger and chat counts.
WITH o AS (SELECT old_email, COUNT(*) AS n FROM identity_moves GROUP BY old_email),
nu AS (SELECT new_user_id, COUNT(*) AS n FROM identity_moves GROUP BY new_user_id),
pm AS (SELECT email, COUNT(*) AS n, min(user_id) AS uid FROM profiles WHERE email IS NOT NULL GROUP BY email),
tx AS (SELECT user_id, COUNT(*) AS n FROM ledger GROUP BY user_id),
ch AS (SELECT user_id, COUNT(*) AS n FROM chat_threads GROUP BY user_id),
s AS (
  SELECT m.old_email, m.new_user_id, pm.uid,
         CASE WHEN o.n > 1 OR nu.n > 1 OR m.new_email IN (SELECT old_email FROM identity_moves)
                   OR coalesce(pm.n, 0) > 1 THEN 'rejected'
              WHEN pm.n IS NULL THEN 'no_match' ELSE 'moved' END AS status
  FROM identity_moves m JOIN o ON o.old_email = m.old_email JOIN nu ON nu.new_user_id = m.new_user_id
  LEFT JOIN pm ON pm.email = m.old_email
)
SELECT s.old_email, s.new_user_id, s.status, CASE WHEN s.status = 'moved' THEN s.uid END AS old_user_id,
       CAST(CASE WHEN s.status = 'moved' THEN coalesce(tx.n, 0) END AS BIGINT) AS n_transactions,
       CAST(CASE WHEN s.status = 'moved' THEN coalesce(ch.n, 0) END AS BIGINT) AS n_chats
FROM s LEFT JOIN tx ON tx.user_id = s.uid LEFT JOIN ch ON ch.user_id = s.uid
