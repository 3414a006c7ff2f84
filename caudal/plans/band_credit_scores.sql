-- Credit score and its inclusive band.
WITH s AS (SELECT user_id, CASE WHEN credit IS NULL OR credit.payment_history IS NULL OR credit.utilization IS NULL
            OR credit.age_years IS NULL OR credit.types IS NULL OR credit.applications IS NULL THEN NULL
       ELSE CAST(round(400 + 450 * (
              0.35 * least(greatest(credit.payment_history / 100, 0.0), 1.0)
            + 0.30 * least(greatest(1 - credit.utilization / 100, 0.0), 1.0)
            + 0.15 * least(greatest(credit.age_years / 20, 0.0), 1.0)
            + 0.10 * least(greatest(credit.types / 5, 0.0), 1.0)
            + 0.10 * least(greatest(1 - credit.applications / 6, 0.0), 1.0))) AS INTEGER) END AS score FROM profiles)
SELECT user_id, score,
       CASE WHEN score BETWEEN 400 AND 579 THEN '400-579' WHEN score BETWEEN 580 AND 649 THEN '580-649'
            WHEN score BETWEEN 650 AND 699 THEN '650-699' WHEN score BETWEEN 700 AND 749 THEN '700-749'
            WHEN score BETWEEN 750 AND 850 THEN '750-850' END AS band
FROM s
