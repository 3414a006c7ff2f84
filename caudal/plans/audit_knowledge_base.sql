-- What is wrong with each live page: no text or title, a repeated title, or a broken place in the tree.
WITH RECURSIVE top AS (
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
),
up AS (
  SELECT page_id, parent_id AS ancestor FROM kb_pages WHERE parent_id IS NOT NULL
  UNION ALL
  SELECT up.page_id, p.parent_id FROM up JOIN kb_pages p ON p.page_id = up.ancestor WHERE p.parent_id IS NOT NULL
),
below AS (SELECT DISTINCT up.page_id FROM up JOIN kb_pages p ON p.page_id = up.ancestor WHERE p.archived),
live AS (
  SELECT page_id, title, parent_id, trim(lower(regexp_replace(strip_accents(title), '[^\x{00}-\x{7F}]', '', 'g'))) AS key FROM kb_pages WHERE NOT archived
),
often AS (SELECT key FROM live WHERE key <> '' GROUP BY key HAVING count(*) > 1)
SELECT page_id, list_filter([
         CASE WHEN coalesce(regexp_replace(r.text, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') = '' THEN 'no_text' END,
         CASE WHEN coalesce(regexp_replace(title, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') = '' THEN 'no_title' END,
         CASE WHEN key IN (SELECT key FROM often) THEN 'repeated_title' END,
         CASE WHEN parent_id IS NOT NULL AND parent_id NOT IN (SELECT page_id FROM kb_pages) THEN 'lost_parent' END,
         CASE WHEN page_id IN (SELECT page_id FROM below) THEN 'archived_ancestor' END
       ], lambda x: x IS NOT NULL) AS issues
FROM live LEFT JOIN rendered r USING (page_id)
