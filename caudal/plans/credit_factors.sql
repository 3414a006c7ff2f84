-- One row per credit factor of each non-null credit profile, warning on utilization above 30.
WITH f AS (
  SELECT user_id, 'payment_history' AS factor, credit.payment_history AS value FROM profiles WHERE credit IS NOT NULL
  UNION ALL SELECT user_id, 'utilization', credit.utilization FROM profiles WHERE credit IS NOT NULL
  UNION ALL SELECT user_id, 'age_years', credit.age_years FROM profiles WHERE credit IS NOT NULL
  UNION ALL SELECT user_id, 'types', credit.types FROM profiles WHERE credit IS NOT NULL
  UNION ALL SELECT user_id, 'applications', credit.applications FROM profiles WHERE credit IS NOT NULL
)
SELECT user_id, factor, value, coalesce(factor = 'utilization' AND value > 30, false) AS warning FROM f
