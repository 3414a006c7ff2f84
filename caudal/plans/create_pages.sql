-- One new page per logged create call, with an id hashed from the call key.
WITH calls AS (
  SELECT run_id, step, ts, args->>'$.title' AS title, args->>'$.content' AS content
  FROM (SELECT DISTINCT ON (run_id, step) run_id, step, ts, args FROM agent_steps WHERE tool = 'create_page')
  WHERE json_valid(args) AND json_type(args) = 'OBJECT' AND json_type(args, '$.title') = 'VARCHAR' AND json_type(args, '$.content') = 'VARCHAR'
)
SELECT run_id, step, left(sha256('page:' || run_id || ':' || step), 32) AS page_id, 'kb-root' AS parent_id,
       title, content
FROM calls
