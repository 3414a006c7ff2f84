-- Title hits, then content hits, of each query over live pages; eight per query.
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
),
q(query_id, fq) AS (
  SELECT query_id, lower(regexp_replace(strip_accents(q), '[^\x{00}-\x{7F}]', '', 'g')) FROM (VALUES ('q1', 'ción'), ('q2', 'AHORRO'), ('q3', 'mar'), ('q4', 'ÑO'), ('q5', '¿¡'), ('q6', 'la')) v(query_id, q)
),
docs AS (
  SELECT p.page_id, lower(regexp_replace(strip_accents(p.title), '[^\x{00}-\x{7F}]', '', 'g')) AS tkey, lower(regexp_replace(strip_accents(coalesce(r.text, '')), '[^\x{00}-\x{7F}]', '', 'g')) AS ckey
  FROM kb_pages p LEFT JOIN rendered r USING (page_id) WHERE NOT p.archived
),
hits AS (
  SELECT q.query_id, d.page_id,
         CASE WHEN coalesce(strpos(d.tkey, q.fq) > 0, false) THEN 'title' ELSE 'content' END AS matched_on
  FROM docs d JOIN q ON q.fq <> '' AND (coalesce(strpos(d.tkey, q.fq) > 0, false) OR strpos(d.ckey, q.fq) > 0)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY CASE WHEN matched_on = 'title' THEN 0 ELSE 1 END, page_id) AS rank
  FROM hits
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, page_id, matched_on FROM ranked WHERE rank <= 8
