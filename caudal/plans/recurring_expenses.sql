-- Same user, category and amount spent in at least two distinct months.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) tx_id, user_id,
         lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind,
         amount, category, ts, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM ledger
  WHERE lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('income', 'expense')
    AND amount > 0
)
SELECT user_id, category, amount, COUNT(DISTINCT month) AS n_months
FROM tx WHERE kind = 'expense' AND category IS NOT NULL
GROUP BY user_id, category, amount
HAVING COUNT(DISTINCT month) >= 2
