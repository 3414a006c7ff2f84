-- How long users waited for answers, by the day of their question.
WITH m AS (
  SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, ts FROM chat_messages WHERE role IN ('user', 'assistant')
),
n AS (
  SELECT *, lead(role) OVER w AS next_role, lead(ts) OVER w AS next_ts FROM m WINDOW w AS (PARTITION BY conv_id ORDER BY turn)
),
q AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN next_role = 'assistant' THEN epoch_us(next_ts) - epoch_us(ts) END AS wait
  FROM n WHERE role = 'user'
)
SELECT day, count(*) AS n_questions, count(*) FILTER (wait IS NULL) AS n_unanswered,
       count(*) FILTER (wait > 15000000) AS n_timeouts, avg(wait) / 1e6 AS mean_seconds,
       list_sort(list(wait) FILTER (wait IS NOT NULL))[(95 * count(wait) + 99) // 100] / 1e6 AS p95_seconds
FROM q GROUP BY day
