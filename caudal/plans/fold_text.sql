-- Accent-free lower-case search key of every page title.
SELECT page_id, lower(regexp_replace(strip_accents(title), '[^\x{00}-\x{7F}]', '', 'g')) AS key FROM kb_pages
