-- Final value, contributions, gain and return of every plan, monthly compounding.
WITH p AS (SELECT user_id, unnest(plans, recursive := true) FROM profiles),
v AS (
  SELECT user_id, plan_id,
    CASE WHEN annual_pct / 1200 = 0 THEN CAST(principal AS DOUBLE) + CAST(payment AS DOUBLE) * (12 * years)
         ELSE CAST(principal AS DOUBLE) * pow(1 + annual_pct / 1200, 12 * years)
              + CAST(payment AS DOUBLE) * (pow(1 + annual_pct / 1200, 12 * years) - 1) / (annual_pct / 1200) END AS final_value,
    CAST(principal AS DOUBLE) + CAST(payment AS DOUBLE) * years * 12 AS contributed
  FROM p
)
SELECT user_id, plan_id, final_value, contributed, final_value - contributed AS gain,
       CASE WHEN contributed <> 0 THEN 100 * (final_value - contributed) / contributed END AS roi
FROM v
