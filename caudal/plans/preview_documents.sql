-- Dry run of ingest: title, characters, blank or ok, and the first 500 characters.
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
),
t AS (
  SELECT DISTINCT ON (doc_id) doc_id,
         translate(regexp_replace(regexp_replace(path, '^.*/', ''), '^(.+)\.[^.]*$', '\1'), '_-', '  ') AS stem
  FROM file_pages
),
r AS (
  SELECT doc_id, unnest(regexp_extract_all(stem, '(\pL+|[^\pL]+)')) AS run, generate_subscripts(regexp_extract_all(stem, '(\pL+|[^\pL]+)'), 1) AS i
  FROM t
),
titles AS (
  SELECT t.doc_id, coalesce(string_agg(CASE WHEN regexp_matches(run, '^\pL') THEN upper(run[1]) || lower(run[2:]) ELSE run END, '' ORDER BY i), '') AS title
  FROM t LEFT JOIN r USING (doc_id) GROUP BY t.doc_id
)
SELECT d.doc_id, titles.title, CAST(length(d.text) AS INTEGER) AS n_chars,
       CASE WHEN length(d.text) = 0 THEN 'blank' ELSE 'ok' END AS status,
       CASE WHEN length(d.text) > 0 THEN left(d.text, 500) END AS preview
FROM docs d LEFT JOIN titles USING (doc_id)
