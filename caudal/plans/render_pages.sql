-- Plain text of every page, two levels of blocks deep.
WITH top AS (
  SELECT page_id, block_id AS root, pos AS rpos, kind,
         coalesce(array_to_string(list_transform(spans, lambda s: coalesce(s.text, '')), ''), '') AS t
  FROM kb_blocks
  WHERE parent_block_id IS NULL
    AND kind IN ('paragraph', 'bulleted_list_item', 'numbered_list_item', 'heading_1', 'heading_2', 'heading_3')
),
child AS (
  SELECT parent_block_id, pos, block_id,
         coalesce(array_to_string(list_transform(spans, lambda s: coalesce(s.text, '')), ''), '') AS t
  FROM kb_blocks
  WHERE parent_block_id IS NOT NULL AND kind IN ('paragraph', 'bulleted_list_item', 'numbered_list_item')
),
lines AS (
  SELECT page_id, rpos, root, 0 AS level, CAST(0 AS BIGINT) AS cpos, '' AS cbid,
         CASE WHEN kind IN ('bulleted_list_item', 'numbered_list_item') THEN '- ' || t ELSE t END AS line
  FROM top WHERE length(t) > 0
  UNION ALL
  SELECT top.page_id, top.rpos, top.root, 1, child.pos, child.block_id, '  - ' || child.t
  FROM child JOIN top ON child.parent_block_id = top.root
  WHERE length(child.t) > 0
),
rendered AS (
  SELECT page_id, string_agg(line, chr(10) ORDER BY rpos, root, level, cpos, cbid) AS text
  FROM lines GROUP BY page_id
)
SELECT p.page_id, coalesce(r.text, '') AS text FROM kb_pages p LEFT JOIN rendered r USING (page_id)
