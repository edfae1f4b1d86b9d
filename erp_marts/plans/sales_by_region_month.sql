-- Net sales by region, month and voucher type over the sales fact at as_of 2025-01-01.
WITH f AS (WITH cur AS (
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
    FROM doc_headers WHERE family IN ('order', 'draft', 'invoice', 'return', 'credit')) WHERE rn = 1
),
h AS (SELECT * FROM cur WHERE doc_date >= TIMESTAMP '2024-01-01 00:00:00'),
all_lines AS (SELECT DISTINCT * FROM doc_lines WHERE family IN ('order', 'draft', 'invoice', 'return', 'credit')),
l AS (SELECT * FROM all_lines WHERE doc_date >= TIMESTAMP '2024-01-01 00:00:00'),
order_status AS (
  SELECT doc_entry, line_num, max(line_status) AS st FROM all_lines WHERE family = 'order' GROUP BY ALL
),
j AS (
  SELECT l.*, h.doc_num AS h_doc_num, h.obj_type AS h_obj_type, h.card_code AS h_card_code,
         h.u_card_code AS h_u_card_code, h.doc_status AS h_doc_status, h.slp_code AS h_slp_code,
         h.canceled AS h_canceled, h.doc_total AS h_doc_total, h.gros_profit AS h_gros_profit,
         os.st AS order_st
  FROM l JOIN h ON l.family = h.family AND l.doc_entry = h.doc_entry
  LEFT JOIN order_status os ON l.family = 'invoice' AND os.doc_entry = l.base_entry AND os.line_num = l.line_num
),
kept AS (
  SELECT * FROM j WHERE
    (family = 'order' AND line_status = 'O' AND h_card_code NOT IN ('C000000001', 'C000000002'))
    OR (family = 'draft' AND (base_type IS NULL OR base_type <> 17) AND h_doc_status = 'O'
        AND h_card_code NOT IN ('C000000001', 'C000000002', 'C000000003')
        AND (h_obj_type IS NULL OR h_obj_type <> 15))
    OR family IN ('invoice', 'return', 'credit')
),
brands AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'brand' GROUP BY code),
whs AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'warehouse' GROUP BY code),
objs AS (SELECT DISTINCT code FROM code_lookups WHERE kind = 'object_type'),
staff AS (SELECT slp_code, arg_min(full_name, emp_id) AS full_name FROM employees WHERE slp_code IS NOT NULL GROUP BY slp_code)
SELECT k.family, k.doc_entry, k.line_num,
  CASE k.family WHEN 'order' THEN 'Pending_kho' WHEN 'draft' THEN 'Pending_ketoan'
                WHEN 'return' THEN 'Sale Return' ELSE 'Sale Order' END AS voucher_type,
  k.doc_date, k.h_doc_num AS doc_num, k.h_card_code AS card_code, k.h_u_card_code AS customer_code,
  p.card_name AS customer_name, t.region_name, t.province, k.h_slp_code AS slp_code,
  s.full_name AS salesperson_name, k.item_code, pr.item_name, g.group_name, b.name AS brand_name,
  k.whs_code, w.name AS whs_name,
  CASE WHEN k.family = 'invoice' THEN coalesce(k.order_st, k.line_status) ELSE k.line_status END AS line_status,
  k.h_canceled AS canceled,
  CASE WHEN k.family IN ('return', 'credit') THEN -k.quantity ELSE k.quantity END AS quantity,
  k.price,
  CASE WHEN k.family IN ('return', 'credit') THEN -k.line_total ELSE k.line_total END AS line_total,
  k.grss_profit, k.h_doc_total AS doc_total, k.h_gros_profit AS gros_profit
FROM kept k
JOIN objs o ON o.code = CAST(k.h_obj_type AS VARCHAR)
LEFT JOIN partners p ON p.card_code = k.h_u_card_code
LEFT JOIN territories t ON t.territory = p.terr_id
LEFT JOIN products pr ON pr.item_code = k.item_code
LEFT JOIN item_groups g ON g.group_code = pr.group_code
LEFT JOIN brands b ON b.code = CAST(pr.brand_code AS VARCHAR)
LEFT JOIN whs w ON w.code = k.whs_code
LEFT JOIN staff s ON s.slp_code = k.h_slp_code)
SELECT region_name, CAST(date_trunc('month', doc_date) AS DATE) AS month, voucher_type,
  CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,6)) AS net_sales, count(*) AS lines
FROM f GROUP BY ALL
