-- Ancestor chain of every page from its root down to its parent.
WITH RECURSIVE walk(page_id, cur, anc) AS (
  SELECT page_id, parent_id, CASE WHEN parent_id IS NULL THEN []::VARCHAR[] ELSE [parent_id] END FROM kb_pages
  UNION ALL
  SELECT w.page_id, p.parent_id, list_prepend(p.parent_id, w.anc)
  FROM walk w JOIN kb_pages p ON p.page_id = w.cur
  WHERE p.parent_id IS NOT NULL
)
SELECT page_id, arg_max(anc, len(anc)) AS ancestors, CAST(max(len(anc)) AS INTEGER) AS depth
FROM walk GROUP BY page_id
