-- Each month's category spending and the mean of the three previous calendar months.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) tx_id, user_id,
         lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind,
         amount, category, ts, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM ledger
  WHERE lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('income', 'expense')
    AND amount > 0
),
m AS (
  SELECT user_id, month, category, SUM(amount) AS actual,
         CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS mi
  FROM tx WHERE kind = 'expense' AND category IS NOT NULL
  GROUP BY user_id, month, category
)
SELECT a.user_id, a.month, a.category, CAST(a.actual AS DECIMAL(18,2)) AS actual,
       CAST(coalesce((SELECT SUM(b.actual) FROM m b WHERE b.user_id = a.user_id AND b.category = a.category
                        AND b.mi BETWEEN a.mi - 3 AND a.mi - 1), 0) AS DOUBLE) / 3 AS estimate
FROM m a
