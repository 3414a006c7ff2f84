-- Real rate against 5% inflation and rule-of-72 doubling time of every plan and goal rate.
WITH r AS (
  SELECT DISTINCT annual_pct FROM (
    SELECT unnest(plans).annual_pct AS annual_pct FROM profiles
    UNION ALL SELECT unnest(goals).annual_pct FROM profiles) WHERE annual_pct IS NOT NULL
)
SELECT annual_pct, annual_pct - 5 AS real_rate, CASE WHEN annual_pct > 0 THEN 72 / annual_pct END AS doubling_years FROM r
