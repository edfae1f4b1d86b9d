-- Line fact of non-cancelled purchase invoices with name lookups.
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
h AS (SELECT * FROM cur WHERE family = 'purchase_invoice' AND canceled = 'N'),
l AS (SELECT DISTINCT * FROM doc_lines WHERE family = 'purchase_invoice'),
brands AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'brand' GROUP BY code),
whs AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'warehouse' GROUP BY code),
vt AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'voucher_type' GROUP BY code),
staff AS (SELECT slp_code, arg_min(full_name, emp_id) AS full_name FROM employees WHERE slp_code IS NOT NULL GROUP BY slp_code)
SELECT l.doc_entry, l.line_num, h.doc_num, h.doc_date, h.card_code, v.card_name AS vendor_name, l.item_code,
  p.item_name, g.group_name, b.name AS brand_name, l.whs_code, w.name AS whs_name, h.slp_code,
  s.full_name AS salesperson_name, vt.name AS voucher_type_name, l.quantity, l.price, l.line_total, l.rate, l.currency
FROM l JOIN h ON h.family = l.family AND h.doc_entry = l.doc_entry
LEFT JOIN partners v ON v.card_code = h.u_card_code
LEFT JOIN products p ON p.item_code = l.item_code
LEFT JOIN item_groups g ON g.group_code = p.group_code
LEFT JOIN brands b ON b.code = CAST(p.brand_code AS VARCHAR)
LEFT JOIN whs w ON w.code = l.whs_code
LEFT JOIN staff s ON s.slp_code = h.slp_code
LEFT JOIN vt ON vt.code = h.voucher_type_id
