-- Route and history turns of every non-blank chat request.
WITH m AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role FROM chat_messages),
h AS (
  SELECT conv_id, list(turn ORDER BY turn) AS turns FROM (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS rn FROM m WHERE role IN ('user', 'assistant'))
  WHERE rn <= 8 GROUP BY conv_id
)
SELECT r.request_id,
       CASE WHEN r.context IS NOT NULL AND regexp_matches(r.context, '[^\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN 'personal' ELSE 'tools' END AS route,
       NOT (r.context IS NOT NULL AND regexp_matches(r.context, '[^\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) AS tools_enabled,
       coalesce(h.turns, []::BIGINT[]) AS history_turns,
       regexp_replace(r.message, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS message
FROM chat_requests r LEFT JOIN h USING (conv_id)
WHERE r.message IS NOT NULL AND regexp_matches(r.message, '[^\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
