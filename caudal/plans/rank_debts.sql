-- Avalanche and snowball order of each user's debts; the avalanche first gets 1000 extra.
WITH d AS (SELECT user_id, unnest(debts, recursive := true) FROM profiles),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY annual_pct DESC NULLS LAST, balance ASC NULLS LAST, debt_id COLLATE "binary" ASC NULLS LAST) AS avalanche,
    row_number() OVER (PARTITION BY user_id ORDER BY balance ASC NULLS LAST, annual_pct DESC NULLS LAST, debt_id COLLATE "binary" ASC NULLS LAST) AS snowball
  FROM d
)
SELECT user_id, debt_id, CAST(avalanche AS INTEGER) AS avalanche, CAST(snowball AS INTEGER) AS snowball,
       CAST(minimum + CASE WHEN avalanche = 1 THEN 1000 ELSE 0 END AS DECIMAL(18,2)) AS payment,
       coalesce(annual_pct > 15, false) AS high_rate
FROM r
