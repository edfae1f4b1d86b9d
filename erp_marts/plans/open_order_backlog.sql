-- Open sales-order quantity and value per warehouse and item.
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
h AS (SELECT * FROM cur WHERE family = 'order' AND doc_status = 'O' AND canceled = 'N'),
l AS (SELECT DISTINCT * FROM doc_lines WHERE family = 'order' AND line_status = 'O')
SELECT l.whs_code, l.item_code, CAST(sum(l.quantity) AS DECIMAL(38,6)) AS open_quantity,
  CAST(sum(l.line_total) AS DECIMAL(38,6)) AS open_value, count(DISTINCT l.doc_entry) AS orders,
  min(h.doc_date) AS oldest
FROM l JOIN h ON l.family = h.family AND l.doc_entry = h.doc_entry GROUP BY ALL
