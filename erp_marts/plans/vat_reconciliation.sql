-- Monthly output VAT of sales documents against the VAT account.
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
d AS (SELECT CAST(date_trunc('month', doc_date) AS DATE) AS month,
        sum(CASE WHEN family = 'credit' THEN -coalesce(vat_sum, 0) ELSE coalesce(vat_sum, 0) END) AS v
      FROM cur WHERE family IN ('invoice', 'credit') AND canceled = 'N' GROUP BY 1),
l AS (SELECT CAST(date_trunc('month', ref_date) AS DATE) AS month, sum(coalesce(credit, 0) - coalesce(debit, 0)) AS v
      FROM journal_lines WHERE account = '333110' GROUP BY 1)
SELECT coalesce(d.month, l.month) AS month, CAST(coalesce(d.v, 0) AS DECIMAL(38,6)) AS document_vat,
  CAST(coalesce(l.v, 0) AS DECIMAL(38,6)) AS ledger_vat, CAST(coalesce(d.v, 0) - coalesce(l.v, 0) AS DECIMAL(38,6)) AS difference
FROM d FULL JOIN l ON d.month = l.month
