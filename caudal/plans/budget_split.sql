-- Needs, wants and savings spending per user and month against 50/30/20 of income.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) tx_id, user_id,
         lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS kind,
         amount, category, ts, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM ledger
  WHERE lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('income', 'expense')
    AND amount > 0
),
b AS (
  SELECT *, CASE
    WHEN regexp_replace(category, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') SIMILAR TO '.*(Vivienda|Comida|Transporte|Servicios|Salud|Educación)' THEN 'needs'
    WHEN regexp_replace(category, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') SIMILAR TO '.*(Ocio|Ropa)' THEN 'wants'
    WHEN regexp_replace(category, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') SIMILAR TO '.*(Inversiones|Deudas)' THEN 'savings' END AS bucket
  FROM tx
),
m AS (
  SELECT user_id, month,
         SUM(CASE WHEN kind = 'income' THEN amount ELSE 0 END) AS income,
         SUM(CASE WHEN kind = 'expense' AND bucket = 'needs' THEN amount ELSE 0 END) AS needs,
         SUM(CASE WHEN kind = 'expense' AND bucket = 'wants' THEN amount ELSE 0 END) AS wants,
         SUM(CASE WHEN kind = 'expense' AND bucket = 'savings' THEN amount ELSE 0 END) AS savings
  FROM b GROUP BY user_id, month
),
u AS (
  SELECT user_id, month, 'needs' AS bucket, needs AS actual, round(income * 0.50, 2) AS target FROM m
  UNION ALL SELECT user_id, month, 'wants', wants, round(income * 0.30, 2) FROM m
  UNION ALL SELECT user_id, month, 'savings', savings, round(income * 0.20, 2) FROM m
)
SELECT user_id, month, bucket, CAST(actual AS DECIMAL(18,2)) AS actual, CAST(target AS DECIMAL(18,2)) AS target,
       CAST(target - actual AS DECIMAL(18,2)) AS gap
FROM u
