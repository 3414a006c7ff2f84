-- Archive flag of every page after archiving the direct children of every top page.
SELECT page_id,
       archived OR coalesce(parent_id IN (SELECT page_id FROM kb_pages WHERE parent_id IS NULL), false) AS archived
FROM kb_pages
