-- The known category that each ledger row means, and what tells so.
WITH known AS (
  SELECT name, split_part(name, ' ', 1) AS emoji, split_part(name, ' ', 2) AS word FROM (VALUES
    ('💼 Nómina'),
    ('💻 Honorarios'),
    ('🎁 Regalo'),
    ('🏠 Vivienda'),
    ('🍽️ Comida'),
    ('🚌 Transporte'),
    ('💡 Servicios'),
    ('🎬 Ocio'),
    ('👕 Ropa'),
    ('🩺 Salud'),
    ('📚 Educación'),
    ('📈 Inversiones'),
    ('💳 Deudas')) v(name)
),
l AS (SELECT DISTINCT ON (tx_id) tx_id, category, emoji FROM ledger)
SELECT tx_id,
       CASE WHEN a.name IS NOT NULL THEN l.category WHEN b.name IS NOT NULL THEN b.name
            WHEN c.name IS NOT NULL THEN c.name ELSE l.category END AS category,
       CASE WHEN a.name IS NOT NULL THEN 'none' WHEN b.name IS NOT NULL THEN 'text'
            WHEN c.name IS NOT NULL THEN 'emoji' ELSE 'unknown' END AS repair
FROM l
LEFT JOIN known a ON l.category = a.name
LEFT JOIN known b ON lower(regexp_replace(l.category, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN (lower(b.name), lower(b.word))
LEFT JOIN known c ON coalesce(regexp_replace(l.category, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') = '' AND regexp_replace(l.emoji, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = c.emoji
