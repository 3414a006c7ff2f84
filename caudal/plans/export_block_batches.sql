-- Each page's top-level blocks in (pos, block_id) order, packed into batches of 90.
WITH b AS (
  SELECT page_id, block_id, row_number() OVER (PARTITION BY page_id ORDER BY pos, block_id COLLATE "binary") AS rn
  FROM kb_blocks WHERE parent_block_id IS NULL
)
SELECT page_id, CAST((rn - 1) // 90 AS INTEGER) AS batch_no, list(block_id ORDER BY rn) AS block_ids,
       CAST(COUNT(*) AS INTEGER) AS n_blocks
FROM b GROUP BY page_id, (rn - 1) // 90
