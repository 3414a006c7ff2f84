-- Every plan projected at each reference instrument's rate, ranked within the plan.
WITH p AS (SELECT user_id, unnest(plans, recursive := true) FROM profiles),
i(instrument, rate) AS (VALUES ('a', 10.5), ('b', 12.0), ('c', 9.0), ('d', 10.0), ('e', 7.0), ('f', 3.0), ('g', 0.0)),
v AS (
  SELECT user_id, plan_id, instrument,
    CASE WHEN CAST(rate AS DOUBLE) / 1200 = 0 THEN CAST(principal AS DOUBLE) + CAST(payment AS DOUBLE) * (12 * years)
         ELSE CAST(principal AS DOUBLE) * pow(1 + CAST(rate AS DOUBLE) / 1200, 12 * years)
              + CAST(payment AS DOUBLE) * (pow(1 + CAST(rate AS DOUBLE) / 1200, 12 * years) - 1) / (CAST(rate AS DOUBLE) / 1200) END AS final_value
  FROM p CROSS JOIN i
)
SELECT user_id, plan_id, instrument, final_value,
       CAST(rank() OVER (PARTITION BY user_id, plan_id ORDER BY final_value DESC) AS INTEGER) AS rank
FROM v
