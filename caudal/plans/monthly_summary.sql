-- Income, expenses, balance and sign per user and UTC month over valid, de-duplicated rows.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) tx_id, user_id,
         lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind,
         amount, category, ts, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM ledger
  WHERE lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('income', 'expense')
    AND amount > 0
)
SELECT user_id, month,
       CAST(SUM(CASE WHEN kind = 'income' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS income,
       CAST(SUM(CASE WHEN kind = 'expense' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS expenses,
       CAST(SUM(CASE WHEN kind = 'income' THEN amount ELSE -amount END) AS DECIMAL(18,2)) AS balance,
       CASE WHEN SUM(CASE WHEN kind = 'income' THEN amount ELSE -amount END) > 0 THEN 'positive'
            WHEN SUM(CASE WHEN kind = 'income' THEN amount ELSE -amount END) < 0 THEN 'negative'
            ELSE 'zero' END AS sign
FROM tx
GROUP BY user_id, month
