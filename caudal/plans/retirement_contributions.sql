-- Employer, worker and state retirement shares of salary, and the fund by age at 2026-12-31.
WITH a AS (
  SELECT user_id, salary,
         2026 - year(birth_date) - CASE WHEN strftime(birth_date, '%m%d') > '1231' THEN 1 ELSE 0 END AS age,
         birth_date
  FROM profiles WHERE salary IS NOT NULL
)
SELECT user_id,
  CASE WHEN birth_date IS NULL THEN NULL WHEN age <= 36 THEN 'fund_1' WHEN age <= 45 THEN 'fund_2'
       WHEN age <= 59 THEN 'fund_3' ELSE 'fund_4' END AS fund,
  CAST(round(salary * 0.065, 2) AS DECIMAL(18,2)) AS employer,
  CAST(round(salary * 0.01125, 2) AS DECIMAL(18,2)) AS worker,
  CAST(round(salary * 0.00225, 2) AS DECIMAL(18,2)) AS state,
  CAST(round(salary * 0.065, 2) + round(salary * 0.01125, 2) + round(salary * 0.00225, 2) AS DECIMAL(18,2)) AS total
FROM a
