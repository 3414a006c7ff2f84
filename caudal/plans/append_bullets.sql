-- The bullet each accepted append call adds, at the end of its page in call order.
WITH calls AS (
  SELECT run_id, step, ts, args->>'$.page_id' AS page_id, args->>'$.content' AS content
  FROM (SELECT DISTINCT ON (run_id, step) run_id, step, ts, args FROM agent_steps WHERE tool = 'append_to_page')
  WHERE json_valid(args) AND json_type(args) = 'OBJECT' AND json_type(args, '$.page_id') = 'VARCHAR' AND json_type(args, '$.content') = 'VARCHAR'
),
accepted AS (SELECT * FROM calls WHERE page_id IN (SELECT page_id FROM kb_pages)),
last AS (SELECT page_id, max(pos) AS m FROM kb_blocks WHERE parent_block_id IS NULL GROUP BY page_id)
SELECT a.run_id, a.step, a.page_id,
       CAST(coalesce(l.m, -1) + row_number() OVER (PARTITION BY a.page_id ORDER BY a.ts, a.run_id, a.step) AS BIGINT) AS pos,
       'bulleted_list_item' AS kind, a.content AS text
FROM accepted a LEFT JOIN last l USING (page_id)
