-- Display title of each distinct file path: file stem, '_'/'-' as spaces, letters after non-letters capitalised.
WITH s AS (
  SELECT DISTINCT path,
         translate(regexp_replace(regexp_replace(path, '^.*/', ''), '^(.+)\.[^.]*$', '\1'), '_-', '  ') AS stem
  FROM file_pages
),
r AS (
  SELECT path, unnest(regexp_extract_all(stem, '(\pL+|[^\pL]+)')) AS run, generate_subscripts(regexp_extract_all(stem, '(\pL+|[^\pL]+)'), 1) AS i
  FROM s
)
SELECT s.path, coalesce(string_agg(CASE WHEN regexp_matches(run, '^\pL') THEN upper(run[1]) || lower(run[2:]) ELSE run END, '' ORDER BY i), '') AS title
FROM s LEFT JOIN r USING (path) GROUP BY s.path
