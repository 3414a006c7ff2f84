-- Recovery status of every failed step, with the recovered call.
WITH e AS (
  SELECT DISTINCT ON (run_id, step) run_id, step, error,
         regexp_extract(error, '(?s)''failed_generation'':\s*''(.*?)''[,}]', 1) AS gen,
         regexp_matches(error, '(?s)''failed_generation'':\s*''(.*?)''[,}]') AS has_gen
  FROM agent_steps WHERE error IS NOT NULL
),
c AS (SELECT *, nullif(regexp_extract(gen, '<function=([\pL\pN_]+)', 1), '') AS tool, CASE WHEN json_valid(regexp_extract(gen, '(?s)(\{.*?\})', 1)) AND regexp_extract(gen, '(?s)(\{.*?\})', 1) <> '' THEN json(regexp_extract(gen, '(?s)(\{.*?\})', 1)) END AS args FROM e),
s AS (
  SELECT run_id, step, tool, args,
         CASE WHEN strpos(error, 'tool_use_failed') = 0 THEN 'not_recoverable'
              WHEN NOT has_gen THEN 'no_generation'
              WHEN tool IS NOT NULL AND args IS NOT NULL THEN 'recovered'
              ELSE 'unparsable' END AS status
  FROM c
)
SELECT run_id, step, status, CASE WHEN status = 'recovered' THEN tool END AS tool,
       CASE WHEN status = 'recovered' THEN CAST(args AS VARCHAR) END AS args
FROM s
