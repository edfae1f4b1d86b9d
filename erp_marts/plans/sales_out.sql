-- Billed and pending sales lines net of header discount since 2024-01-01, as a set.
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
h AS (SELECT * FROM cur WHERE doc_date >= TIMESTAMP '2024-01-01'
      AND ((family IN ('invoice', 'credit') AND canceled = 'N') OR (family IN ('order', 'draft') AND doc_status = 'O'))),
l AS (SELECT DISTINCT * FROM doc_lines WHERE family IN ('invoice', 'credit', 'order', 'draft')),
staff AS (SELECT slp_code, arg_min(full_name, emp_id) AS full_name FROM employees WHERE slp_code IS NOT NULL GROUP BY slp_code),
r AS (
  SELECT h.family, h.doc_entry, h.doc_num, h.doc_date, h.card_code, h.doc_type, h.disc_prcnt AS hd,
    l.item_code, l.dscription, l.quantity, l.disc_prcnt AS ld, l.line_total, l.total_frgn, l.grss_profit, l.no_invtry_mv,
    CASE WHEN l.slp_code = -1 THEN h.slp_code ELSE l.slp_code END AS sp,
    CASE WHEN h.family = 'credit' THEN -1 ELSE 1 END AS sg
  FROM h LEFT JOIN l ON l.family = h.family AND l.doc_entry = h.doc_entry
)
SELECT DISTINCT r.family, r.doc_entry, r.doc_num, r.doc_date, r.card_code, r.item_code,
  CASE WHEN r.doc_type = 'I' THEN p.item_name ELSE r.dscription END AS item_name,
  CAST(CASE WHEN r.family = 'credit' AND r.no_invtry_mv = 'Y' THEN 0 ELSE sg * r.quantity END AS DECIMAL(38,6)) AS quantity,
  CAST(round(r.ld, 0) AS INTEGER) AS disc_pct,
  CAST(sg * r.line_total * (1 - coalesce(r.hd, 0) / 100) AS DECIMAL(38,6)) AS net_total,
  CAST(sg * r.total_frgn * (1 - coalesce(r.hd, 0) / 100) AS DECIMAL(38,6)) AS net_total_fc,
  CAST(sg * r.grss_profit AS DECIMAL(38,6)) AS grss_profit,
  CASE WHEN r.sp = -1 THEN '' ELSE s.full_name END AS salesperson_name
FROM r LEFT JOIN products p ON p.item_code = r.item_code LEFT JOIN staff s ON s.slp_code = r.sp
