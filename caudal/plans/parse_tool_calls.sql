-- Inline tool calls in step contents and assistant messages.
WITH s AS (
  SELECT DISTINCT ON (run_id, step) run_id || ':' || step AS id, 'step' AS source, content AS text
  FROM agent_steps WHERE content LIKE '%<function=%'
),
m AS (
  SELECT DISTINCT ON (conv_id, turn) conv_id || ':' || turn AS id, 'message' AS source, text
  FROM chat_messages WHERE role = 'assistant' AND text LIKE '%<function=%'
),
x AS (SELECT id, source, nullif(regexp_extract(text, '<function=([\pL\pN_]+)', 1), '') AS tool, CASE WHEN json_valid(regexp_extract(text, '(?s)(\{.*?\})', 1)) AND regexp_extract(text, '(?s)(\{.*?\})', 1) <> '' THEN json(regexp_extract(text, '(?s)(\{.*?\})', 1)) END AS args FROM (SELECT * FROM s UNION ALL SELECT * FROM m))
SELECT id, source, CASE WHEN args IS NOT NULL THEN tool END AS tool,
       CASE WHEN tool IS NOT NULL THEN CAST(args AS VARCHAR) END AS args
FROM x
