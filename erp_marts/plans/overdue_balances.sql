-- Balance and overdue open-invoice amount per partner with a non-zero balance, as of 2025-01-01.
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
h AS (SELECT * FROM cur WHERE family IN ('invoice', 'purchase_invoice') AND doc_status = 'O'
      AND doc_due_date < TIMESTAMP '2025-01-01'),
b AS (SELECT family, card_code, CAST(sum(doc_total - paid_sum) AS DECIMAL(38,6)) AS overdue FROM h GROUP BY ALL)
SELECT DISTINCT p.card_code, p.card_name, p.balance, b.overdue
FROM b JOIN partners p ON p.card_code = b.card_code WHERE p.balance <> 0
