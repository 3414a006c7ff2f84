-- One bullet per live child page title of every parent page, after five header blocks.
SELECT c.parent_id,
       CAST(row_number() OVER (PARTITION BY c.parent_id ORDER BY c.pos, c.page_id) + 4 AS INTEGER) AS pos,
       'bulleted_list_item' AS kind,
       CASE WHEN c.title IS NULL OR c.title = '' THEN 'Sin título' ELSE c.title END AS text
FROM kb_pages c
WHERE NOT c.archived AND c.parent_id IN (SELECT page_id FROM kb_pages)
