-- Dated stock movements per line with price and warehouse name.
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
whs AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'warehouse' GROUP BY code)
SELECT family, doc_entry, line_num, CAST(doc_date AS DATE) AS move_date, item_code, mv.whs_code, whs.name AS whs_name,
  CASE WHEN direction = 'in' THEN quantity ELSE CAST(0 AS DECIMAL(19,6)) END AS in_qty,
  CASE WHEN direction = 'out' THEN quantity ELSE CAST(0 AS DECIMAL(19,6)) END AS out_qty, price
FROM mv LEFT JOIN whs ON whs.code = mv.whs_code
