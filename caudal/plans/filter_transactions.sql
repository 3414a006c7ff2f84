-- Raw ledger rows of March 2026 (UTC) in the food category, repeats included.
SELECT tx_id, user_id, kind, amount, ts
FROM ledger
WHERE strftime(ts AT TIME ZONE 'UTC', '%Y-%m') = '2026-03' AND category = '🍽️ Comida'
