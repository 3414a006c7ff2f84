-- Consecutive calendar months, ending at each month, with the same balance sign.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) tx_id, user_id,
         lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind,
         amount, category, ts, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM ledger
  WHERE lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('income', 'expense')
    AND amount > 0
),
m AS (
  SELECT user_id, month,
         CASE WHEN SUM(CASE WHEN kind = 'income' THEN amount ELSE -amount END) > 0 THEN 'positive'
              WHEN SUM(CASE WHEN kind = 'income' THEN amount ELSE -amount END) < 0 THEN 'negative'
              ELSE 'zero' END AS sign,
         CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS mi
  FROM tx GROUP BY user_id, month
),
s AS (
  SELECT *, CASE WHEN lag(mi) OVER w = mi - 1 AND lag(sign) OVER w = sign THEN 0 ELSE 1 END AS start
  FROM m WINDOW w AS (PARTITION BY user_id ORDER BY mi)
),
i AS (SELECT *, SUM(start) OVER (PARTITION BY user_id ORDER BY mi ROWS UNBOUNDED PRECEDING) AS island FROM s)
SELECT user_id, month, sign, CAST(row_number() OVER (PARTITION BY user_id, island ORDER BY mi) AS INTEGER) AS streak
FROM i
