-- Figures stated in each request's context against the ledger as of the request.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) tx_id, user_id, lower(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS kind, amount,
         written_at, date_trunc('month', ts AT TIME ZONE 'UTC') AS month
  FROM ledger
  WHERE lower(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) IN ('income', 'expense') AND amount > 0
),
r AS (
  SELECT request_id, user_id, ts, date_trunc('month', ts AT TIME ZONE 'UTC') AS month,
         regexp_extract(regexp_extract(context, '(?:^|\n)Ingresos del mes:([^\n]*)', 1), '^[^$]*\$([0-9][0-9,]*(\.[0-9]+)?)', 1) AS i,
         regexp_extract(regexp_extract(context, '(?:^|\n)Gastos del mes:([^\n]*)', 1), '^[^$]*\$([0-9][0-9,]*(\.[0-9]+)?)', 1) AS e
  FROM chat_requests WHERE regexp_matches(context, '[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
),
k AS (
  SELECT r.request_id, TRY_CAST(replace(any_value(i), ',', '') AS DECIMAL(18,2)) AS stated_income,
         CAST(coalesce(sum(amount) FILTER (kind = 'income'), 0) AS DECIMAL(18,2)) AS known_income,
         TRY_CAST(replace(any_value(e), ',', '') AS DECIMAL(18,2)) AS stated_expenses,
         CAST(coalesce(sum(amount) FILTER (kind = 'expense'), 0) AS DECIMAL(18,2)) AS known_expenses
  FROM r LEFT JOIN tx ON tx.user_id = r.user_id AND tx.month = r.month AND tx.written_at <= r.ts
  GROUP BY r.request_id
)
SELECT *, coalesce(stated_income = known_income AND stated_expenses = known_expenses, false) AS "right" FROM k
