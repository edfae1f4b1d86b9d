-- Root of every document line's copied-from chain, with depth and cycle flag.
WITH RECURSIVE k AS (SELECT DISTINCT family, doc_entry, line_num FROM doc_lines),
links AS (
  SELECT family, doc_entry, line_num,
    min({'f': CASE base_type WHEN 13 THEN 'invoice' WHEN 15 THEN 'delivery' WHEN 17 THEN 'order'
               WHEN 18 THEN 'purchase_invoice' WHEN 20 THEN 'goods_receipt' WHEN 69 THEN 'landed_cost' END,
         'e': base_entry, 'l': base_line}) AS p
  FROM doc_lines
  WHERE base_type IN (13, 15, 17, 18, 20, 69) AND base_entry IS NOT NULL AND base_line IS NOT NULL
  GROUP BY ALL
),
edge AS (SELECT links.family, links.doc_entry, links.line_num, p.f AS pf, p.e AS pe, p.l AS pl FROM links
         JOIN k ON k.family = p.f AND k.doc_entry = p.e AND k.line_num = p.l),
walk AS (
  SELECT family, doc_entry, line_num, family AS cf, doc_entry AS ce, line_num AS cl, 0 AS depth,
    [{'f': family, 'e': doc_entry, 'l': line_num}] AS path, false AS cycle, false AS stop FROM k
  UNION ALL
  SELECT w.family, w.doc_entry, w.line_num,
    CASE WHEN list_contains(w.path, {'f': e.pf, 'e': e.pe, 'l': e.pl}) THEN w.cf ELSE e.pf END,
    CASE WHEN list_contains(w.path, {'f': e.pf, 'e': e.pe, 'l': e.pl}) THEN w.ce ELSE e.pe END,
    CASE WHEN list_contains(w.path, {'f': e.pf, 'e': e.pe, 'l': e.pl}) THEN w.cl ELSE e.pl END,
    CASE WHEN list_contains(w.path, {'f': e.pf, 'e': e.pe, 'l': e.pl}) THEN w.depth ELSE w.depth + 1 END,
    list_append(w.path, {'f': e.pf, 'e': e.pe, 'l': e.pl}),
    list_contains(w.path, {'f': e.pf, 'e': e.pe, 'l': e.pl}),
    list_contains(w.path, {'f': e.pf, 'e': e.pe, 'l': e.pl})
  FROM walk w JOIN edge e ON e.family = w.cf AND e.doc_entry = w.ce AND e.line_num = w.cl
  WHERE NOT w.stop
),
last AS (SELECT *, row_number() OVER (PARTITION BY family, doc_entry, line_num ORDER BY cycle DESC, depth DESC) AS rn FROM walk)
SELECT family, doc_entry, line_num, cf AS root_family, ce AS root_doc_entry, cl AS root_line_num,
  CAST(depth AS INTEGER) AS depth, cycle
FROM last WHERE rn = 1
