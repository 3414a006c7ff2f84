-- Monthly saving needed for each goal, with and without interest, and its horizon.
WITH g AS (SELECT user_id, unnest(goals, recursive := true) FROM profiles)
SELECT user_id, goal_id,
  CASE WHEN months IS NULL OR months = 0 THEN NULL
       WHEN annual_pct / 1200 = 0 THEN CAST(target AS DOUBLE) / months
       ELSE CAST(target AS DOUBLE) * (annual_pct / 1200) / (pow(1 + annual_pct / 1200, months) - 1) END AS payment,
  CASE WHEN months IS NULL OR months = 0 THEN NULL ELSE CAST(target AS DOUBLE) / months END AS plain_payment,
  CASE WHEN months < 12 THEN 'short' WHEN months < 60 THEN 'medium' WHEN months >= 60 THEN 'long' END AS horizon
FROM g
