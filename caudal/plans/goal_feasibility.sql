-- Whether each user's mean monthly balance covers the payments for all goals.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) tx_id, user_id, amount, description, lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind,
         strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM ledger
  WHERE lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('income', 'expense') AND amount > 0
),
c AS (
  SELECT user_id, CAST(sum(CASE WHEN kind = 'income' THEN amount ELSE -amount END) AS DOUBLE)
         / count(DISTINCT month) AS capacity
  FROM tx GROUP BY user_id
),
g AS (SELECT user_id, unnest(goals, recursive := true) FROM profiles),
n AS (
  SELECT user_id, CAST(count(*) AS INTEGER) AS n_goals,
         sum(CASE WHEN annual_pct = 0 THEN CAST(target AS DOUBLE) / months
             ELSE CAST(target AS DOUBLE) * (annual_pct / 1200) / (pow(1 + annual_pct / 1200, months) - 1) END) AS needed
  FROM g WHERE target IS NOT NULL AND months > 0 AND annual_pct IS NOT NULL GROUP BY user_id
)
SELECT user_id, n_goals, needed, capacity, needed <= capacity AS achievable FROM n LEFT JOIN c USING (user_id)
