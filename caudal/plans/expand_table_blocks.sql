-- Rows of every table block with cells, row number, width of the first row and header flag.
WITH t AS (
  SELECT block_id AS table_id, coalesce(attrs['has_column_header'] <> 'false', true) AS header
  FROM kb_blocks WHERE kind = 'table'
),
r AS (
  SELECT t.table_id, t.header, from_json(b.attrs['cells'], '["VARCHAR"]') AS cells,
         CAST(row_number() OVER (PARTITION BY t.table_id ORDER BY b.pos, b.block_id) - 1 AS INTEGER) AS row_no
  FROM kb_blocks b JOIN t ON b.parent_block_id = t.table_id
  WHERE b.kind = 'table_row'
)
SELECT table_id, row_no, cells,
       CAST(max(CASE WHEN row_no = 0 THEN len(cells) END) OVER (PARTITION BY table_id) AS INTEGER) AS width,
       row_no = 0 AND header AS is_header
FROM r
