-- One text per document: stripped non-empty pages headed '[Página N]', joined by blank lines.
WITH p AS (
  SELECT DISTINCT ON (doc_id, page_no) doc_id, page_no, path,
         regexp_replace(text, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
  FROM file_pages
),
docs AS (
  SELECT doc_id,
         coalesce(string_agg(CASE WHEN length(t) > 0 THEN '[Página ' || page_no || ']' || chr(10) || t END,
                             chr(10) || chr(10) ORDER BY page_no), '') AS text
  FROM p GROUP BY doc_id
)
SELECT doc_id, text FROM docs
