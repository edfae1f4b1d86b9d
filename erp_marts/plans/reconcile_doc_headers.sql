-- Documents missing, extra or changed in the header copy extracted up to 2024-06-30 23:59:59, dated 2024-01-01 to 2024-06-30.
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
tgt AS (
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
    FROM doc_headers WHERE extracted_at <= TIMESTAMP '2024-06-30 23:59:59') WHERE rn = 1
),
s AS (SELECT * FROM cur WHERE CAST(doc_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
t AS (SELECT * FROM tgt WHERE CAST(doc_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
j AS (
  SELECT coalesce(s.family, t.family) AS family, coalesce(s.doc_entry, t.doc_entry) AS doc_entry,
    CASE WHEN t.family IS NULL THEN 'missing' WHEN s.family IS NULL THEN 'extra'
         WHEN s.doc_status IS DISTINCT FROM t.doc_status OR s.canceled IS DISTINCT FROM t.canceled
           OR s.doc_total IS DISTINCT FROM t.doc_total OR s.paid_sum IS DISTINCT FROM t.paid_sum
           OR s.update_date IS DISTINCT FROM t.update_date THEN 'changed' END AS status,
    s.doc_status AS source_doc_status, t.doc_status AS target_doc_status, s.doc_total AS source_doc_total,
    t.doc_total AS target_doc_total, s.paid_sum AS source_paid_sum, t.paid_sum AS target_paid_sum
  FROM s FULL JOIN t ON s.family = t.family AND s.doc_entry = t.doc_entry
)
SELECT * FROM j WHERE status IS NOT NULL
