-- Average monthly fixed spending over active months, times 3/6, or 6/12 when self-employed.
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
         SUM(CASE WHEN kind = 'expense' AND regexp_replace(category, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') SIMILAR TO '.*(Vivienda|Servicios|Deudas|Educación)'
                  THEN amount ELSE 0 END) AS fixed
  FROM tx GROUP BY user_id, month
),
u AS (SELECT user_id, CAST(SUM(fixed) AS DOUBLE) / COUNT(*) AS monthly_fixed FROM m GROUP BY user_id)
SELECT u.user_id, u.monthly_fixed,
       CASE WHEN coalesce(p.self_employed, false) THEN 6 ELSE 3 END * u.monthly_fixed AS minimum,
       CASE WHEN coalesce(p.self_employed, false) THEN 12 ELSE 6 END * u.monthly_fixed AS recommended,
       coalesce(p.self_employed, false) AS self_employed
FROM u LEFT JOIN profiles p USING (user_id)
