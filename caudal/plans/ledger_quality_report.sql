-- Raw ledger rows per UTC month and validation outcome, with how many arrived over a day late.
WITH r AS (
  SELECT tx_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month,
         written_at > ts + INTERVAL 1 DAY AS late,
         lower(regexp_replace(kind, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k,
         amount
  FROM ledger
),
o AS (
  SELECT month, late,
         CASE WHEN k IS NULL OR k NOT IN ('income', 'expense') THEN 'bad_kind'
              WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
              WHEN row_number() OVER (PARTITION BY tx_id ORDER BY month) > 1 THEN 'duplicate'
              ELSE 'ok' END AS outcome
  FROM r
)
SELECT month, outcome, COUNT(*) AS n_rows, CAST(SUM(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM o GROUP BY month, outcome
