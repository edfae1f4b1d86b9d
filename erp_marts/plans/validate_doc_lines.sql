-- Failed checks per distinct document line.
WITH l AS (SELECT DISTINCT * FROM doc_lines),
h AS (SELECT DISTINCT family, doc_entry FROM doc_headers),
w AS (SELECT DISTINCT code FROM code_lookups WHERE kind = 'warehouse'),
r AS (
  SELECT l.family, l.doc_entry, l.line_num, 'no_header' AS reason FROM l
    WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.family = l.family AND h.doc_entry = l.doc_entry)
  UNION ALL SELECT family, doc_entry, line_num, 'unknown_item' FROM l
    WHERE item_code IS NOT NULL AND item_code NOT IN (SELECT item_code FROM products WHERE item_code IS NOT NULL)
  UNION ALL SELECT family, doc_entry, line_num, 'unknown_warehouse' FROM l
    WHERE whs_code IS NOT NULL AND whs_code NOT IN (SELECT code FROM w)
  UNION ALL SELECT family, doc_entry, line_num, 'bad_quantity' FROM l WHERE quantity IS NULL OR quantity <= 0
)
SELECT DISTINCT * FROM r
