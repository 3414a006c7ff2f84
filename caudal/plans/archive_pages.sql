-- Archive flag of every page after the logged delete calls.
WITH calls AS (
  SELECT run_id, step, ts, args->>'$.page_id' AS page_id
  FROM (SELECT DISTINCT ON (run_id, step) run_id, step, ts, args FROM agent_steps WHERE tool = 'delete_page')
  WHERE json_valid(args) AND json_type(args) = 'OBJECT' AND json_type(args, '$.page_id') = 'VARCHAR'
)
SELECT p.page_id, p.archived OR p.page_id IN (SELECT page_id FROM calls) AS archived FROM kb_pages p
