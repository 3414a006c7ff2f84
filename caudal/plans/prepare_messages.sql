-- Non-blank requests with the stripped message and the prefix kind of their mode.
SELECT request_id, regexp_replace(message, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS message,
       CASE WHEN mode = 'detailed' THEN 'detailed' WHEN mode = 'data_only' THEN 'data_only' ELSE 'none' END AS prefix_kind
FROM chat_requests
WHERE message IS NOT NULL AND regexp_matches(message, '[^\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
