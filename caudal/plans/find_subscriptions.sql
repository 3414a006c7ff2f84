-- Merchants that a user pays at regular intervals, with prices that change by at most a quarter at a time.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) tx_id, user_id, amount, description, lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind,
         CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM ledger
  WHERE lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('income', 'expense') AND amount > 0
),
m AS (
  SELECT nullif(trim(regexp_replace(lower(regexp_replace(strip_accents(regexp_replace(description, '[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g')), '[^\x{00}-\x{7F}]', '', 'g')), ' +', ' ', 'g')), '') AS merchant,
         tx_id, day, user_id, amount
  FROM tx WHERE kind = 'expense'
),
steps AS (
  SELECT user_id, merchant, day, amount, day - lag(day) OVER w AS gap, lag(amount) OVER w AS before
  FROM m WHERE merchant IS NOT NULL WINDOW w AS (PARTITION BY user_id, merchant ORDER BY day, tx_id)
),
g AS (
  SELECT user_id, merchant, count(*) AS n_payments, min(gap) AS low, max(gap) AS high,
         first(amount ORDER BY day) AS first_amount, last(amount ORDER BY day) AS last_amount, max(day) AS last_paid
  FROM steps GROUP BY user_id, merchant
  HAVING bool_and(before IS NULL OR 4 * abs(amount - before) <= before)
),
p AS (
  SELECT *, CASE WHEN low >= 6 AND high <= 8 AND n_payments >= 3 THEN 'weekly'
                 WHEN low >= 26 AND high <= 35 AND n_payments >= 3 THEN 'monthly'
                 WHEN low >= 351 AND high <= 379 AND n_payments >= 2 THEN 'yearly' END AS period
  FROM g
)
SELECT user_id, merchant, period, n_payments, first_amount, last_amount, last_paid,
       CAST(last_amount * CASE period WHEN 'weekly' THEN 52 WHEN 'monthly' THEN 12 ELSE 1 END AS DECIMAL(18,2)) AS yearly_cost
FROM p WHERE period IS NOT NULL
