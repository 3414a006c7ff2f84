-- Turns, calls and outcome of every agent run within its first ten steps.
WITH s AS (SELECT DISTINCT ON (run_id, step) run_id, step, tool, coalesce(content, '') AS content FROM agent_steps),
f AS (
  SELECT run_id, step, content,
         tool IS NOT NULL OR (nullif(regexp_extract(content, '<function=([\pL\pN_]+)', 1), '') IS NOT NULL AND CASE WHEN json_valid(regexp_extract(content, '(?s)(\{.*?\})', 1)) AND regexp_extract(content, '(?s)(\{.*?\})', 1) <> '' THEN json(regexp_extract(content, '(?s)(\{.*?\})', 1)) END IS NOT NULL) AS is_call,
         row_number() OVER (PARTITION BY run_id ORDER BY step) AS rn
  FROM s
),
firsts AS (SELECT * FROM f WHERE rn <= 10),
fin AS (SELECT run_id, min(rn) FILTER (WHERE NOT is_call) AS final_rn, COUNT(*) AS n FROM firsts GROUP BY run_id),
runs AS (
  SELECT fin.run_id, CAST(coalesce(final_rn, n) AS INTEGER) AS n_turns,
         CAST((SELECT COUNT(*) FROM firsts x WHERE x.run_id = fin.run_id AND x.is_call AND x.rn <= coalesce(final_rn, n)) AS INTEGER) AS n_calls,
         CASE WHEN final_rn IS NOT NULL THEN 'answered' ELSE 'exhausted' END AS outcome,
         (SELECT content FROM firsts x WHERE x.run_id = fin.run_id AND x.rn = final_rn) AS answer
  FROM fin
)
SELECT run_id, n_turns, n_calls, outcome, answer FROM runs
