-- Expenses per merchant (the description without accents, case and extra space) and month.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) tx_id, user_id, amount, description, lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind,
         strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM ledger
  WHERE lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('income', 'expense') AND amount > 0
),
m AS (
  SELECT nullif(trim(regexp_replace(lower(regexp_replace(strip_accents(regexp_replace(description, '[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g')), '[^\x{00}-\x{7F}]', '', 'g')), ' +', ' ', 'g')), '') AS merchant,
         month, user_id, amount
  FROM tx WHERE kind = 'expense'
),
g AS (
  SELECT merchant, month, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS n_payments,
         count(DISTINCT user_id) AS n_users
  FROM m GROUP BY merchant, month
)
SELECT *, count(*) OVER (PARTITION BY merchant) AS n_months,
       CAST(sum(total) OVER (PARTITION BY merchant) AS DECIMAL(18,2)) AS merchant_total
FROM g
