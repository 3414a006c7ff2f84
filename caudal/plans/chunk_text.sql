-- Greedy whole-word chunks of at most 1,800 characters' charge per document.
WITH RECURSIVE p AS (
  SELECT DISTINCT ON (doc_id, page_no) doc_id, page_no, path,
         regexp_replace(text, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
  FROM file_pages
),
docs AS (
  SELECT doc_id,
         coalesce(string_agg(CASE WHEN length(t) > 0 THEN '[Página ' || page_no || ']' || chr(10) || t END,
                             chr(10) || chr(10) ORDER BY page_no), '') AS text
  FROM p GROUP BY doc_id
),
norm AS (
  SELECT doc_id, trim(regexp_replace(text, '[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS t FROM docs
),
rec(doc_id, chunk_no, chunk, rest) AS (
  SELECT doc_id, 0, NULL::VARCHAR, t FROM norm WHERE length(t) > 0
  UNION ALL
  SELECT doc_id, chunk_no + 1, c, substr(rest, length(c) + 2)
  FROM (
    SELECT doc_id, chunk_no, rest,
           CASE WHEN length(rest) <= 1799 THEN rest
                WHEN strpos(left(rest, 1800), ' ') > 0 THEN regexp_extract(left(rest, 1800), '^(.*) ', 1)
                ELSE split_part(rest, ' ', 1) END AS c
    FROM rec WHERE length(rest) > 0
  )
),
chunks AS (SELECT doc_id, CAST(chunk_no AS INTEGER) AS chunk_no, chunk AS text FROM rec WHERE chunk_no > 0)
SELECT doc_id, chunk_no, text FROM chunks
