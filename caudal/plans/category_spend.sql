-- Each expense category's total and share of the user's monthly expenses.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) tx_id, user_id,
         lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind,
         amount, category, ts, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM ledger
  WHERE lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('income', 'expense')
    AND amount > 0
),
cat AS (
  SELECT user_id, month, category, SUM(amount) AS total
  FROM tx WHERE kind = 'expense'
  GROUP BY user_id, month, category
)
SELECT user_id, month, category, CAST(total AS DECIMAL(18,2)) AS total,
       CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY user_id, month) AS DOUBLE) AS share,
       CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY user_id, month) AS DOUBLE) > 0.5 AS dominant
FROM cat
