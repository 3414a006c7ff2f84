-- Top-level blocks of every updated page: non-paragraph blocks in order, then the last update's text.
WITH calls AS (
  SELECT run_id, step, ts, args->>'$.page_id' AS page_id, args->>'$.content' AS content
  FROM (SELECT DISTINCT ON (run_id, step) run_id, step, ts, args FROM agent_steps WHERE tool = 'update_page')
  WHERE json_valid(args) AND json_type(args) = 'OBJECT' AND json_type(args, '$.page_id') = 'VARCHAR' AND json_type(args, '$.content') = 'VARCHAR'
),
accepted AS (SELECT * FROM calls WHERE page_id IN (SELECT page_id FROM kb_pages)),
last AS (
  SELECT page_id, content FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY ts DESC, run_id DESC, step DESC) AS rn FROM accepted)
  WHERE rn = 1
),
blocks AS (
  SELECT b.page_id, 0 AS tail, b.pos, b.block_id, b.kind,
         coalesce(array_to_string(list_transform(b.spans, lambda s: coalesce(s.text, '')), ''), '') AS text
  FROM kb_blocks b
  WHERE b.parent_block_id IS NULL AND b.kind <> 'paragraph' AND b.page_id IN (SELECT page_id FROM last)
  UNION ALL
  SELECT page_id, 1, 0, '', 'paragraph', content FROM last
)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY tail, pos, block_id) AS INTEGER) AS ord, kind, text
FROM blocks
