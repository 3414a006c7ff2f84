-- Word count, length flag and tooling terms of every assistant answer.
WITH m AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_messages),
a AS (SELECT conv_id, turn, text, lower(regexp_replace(strip_accents(text), '[^\x{00}-\x{7F}]', '', 'g')) AS k FROM m WHERE role = 'assistant' AND text IS NOT NULL)
SELECT conv_id, turn, CAST(len(regexp_extract_all(text, '[^\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS n_words,
       len(regexp_extract_all(text, '[^\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) > 100 AS too_long,
       list_filter(['function', 'herramienta', 'json', 'api'], lambda t: strpos(k, t) > 0) AS terms_found
FROM a
