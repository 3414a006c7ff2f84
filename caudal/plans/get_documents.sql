-- Profile document lookup for every user with ledger rows.
SELECT k.user_id, p.user_id IS NOT NULL AS found, p.email
FROM (SELECT DISTINCT user_id FROM ledger) k LEFT JOIN profiles p ON p.user_id = k.user_id
