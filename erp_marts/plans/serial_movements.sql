-- Serial movements of the 30 days before 2025-01-01 valued at USD purchase price or item average.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY family, doc_entry ORDER BY
      update_date DESC, extracted_at DESC, doc_num DESC NULLS LAST, obj_type DESC NULLS LAST,
      card_code DESC NULLS LAST, u_card_code DESC NULLS LAST, doc_type DESC NULLS LAST,
      canceled DESC NULLS LAST, doc_status DESC NULLS LAST, doc_date DESC NULLS LAST,
      doc_due_date DESC NULLS LAST, tax_date DESC NULLS LAST, create_date DESC NULLS LAST,
      slp_code DESC NULLS LAST, doc_cur DESC NULLS LAST, doc_rate DESC NULLS LAST,
      disc_prcnt DESC NULLS LAST, doc_total DESC NULLS LAST, vat_sum DESC NULLS LAST,
      total_expns DESC NULLS LAST, dpm_amnt DESC NULLS LAST, round_dif DESC NULLS LAST,
      paid_sum DESC NULLS LAST, gros_profit DESC NULLS LAST, doc_total_sy DESC NULLS LAST,
      paid_sys DESC NULLS LAST, gros_prof_sy DESC NULLS LAST, voucher_type_id DESC NULLS LAST,
      status_id DESC NULLS LAST, comments DESC NULLS LAST) AS rn
    FROM doc_headers) WHERE rn = 1
),
h AS (SELECT family, doc_entry FROM cur WHERE canceled = 'N'
      AND family IN ('goods_receipt', 'return', 'purchase_invoice', 'delivery', 'invoice')),
l AS (SELECT DISTINCT * FROM doc_lines WHERE item_code IS NOT NULL AND no_invtry_mv = 'N'
      AND item_code IN (SELECT item_code FROM products WHERE inventory_item = 'Y')),
mv AS (
  SELECT l.*, CASE WHEN l.family IN ('goods_receipt', 'return') OR (l.family = 'purchase_invoice' AND l.base_type IS NULL)
                   THEN 'in' ELSE 'out' END AS direction
  FROM l JOIN h ON h.family = l.family AND h.doc_entry = l.doc_entry
  WHERE l.family IN ('goods_receipt', 'return', 'delivery', 'invoice')
     OR (l.family = 'purchase_invoice' AND l.base_type IS NULL)
),
sm AS (SELECT family, doc_entry, line_num, CAST(doc_date AS DATE) AS move_date, item_code, whs_code, direction,
         unnest(serials) AS serial FROM mv WHERE serials IS NOT NULL),
ph AS (SELECT family, doc_entry FROM cur WHERE family IN ('goods_receipt', 'purchase_invoice') AND canceled = 'N'),
pl AS (SELECT l.* FROM (SELECT DISTINCT * FROM doc_lines WHERE family IN ('goods_receipt', 'purchase_invoice')) l
       JOIN ph ON ph.family = l.family AND ph.doc_entry = l.doc_entry),
sp AS (SELECT unnest(serials) AS serial, CAST(price AS DOUBLE) AS sprice FROM pl WHERE currency = 'USD' AND serials IS NOT NULL),
ap AS (SELECT item_code, sum(CASE WHEN currency = 'VND' THEN CAST(price AS DOUBLE) / 23500.0 ELSE CAST(price AS DOUBLE) END
                            * CAST(quantity AS DOUBLE)) / sum(CAST(quantity AS DOUBLE)) AS aprice
       FROM pl WHERE quantity > 0 GROUP BY 1)
SELECT sm.serial, sm.item_code, sm.family, sm.doc_entry, sm.line_num, sm.move_date, sm.whs_code, sm.direction,
  coalesce(sp.sprice, ap.aprice) AS unit_cost
FROM sm LEFT JOIN sp ON sp.serial = sm.serial LEFT JOIN ap ON ap.item_code = sm.item_code
WHERE sm.move_date >= DATE '2024-12-02'
