-- Customers with invoices in the year up to 2025-01-01, the last of them at least 90 days earlier.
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
h AS (SELECT *, CAST(doc_date AS DATE) AS day FROM cur WHERE family IN ('invoice', 'credit') AND canceled = 'N'),
recent AS (SELECT * FROM h WHERE day > DATE '2024-01-01' AND day <= DATE '2025-01-01'),
l AS (SELECT DISTINCT * FROM doc_lines),
totals AS (
  SELECT card_code, sum(CASE family WHEN 'credit' THEN -line_total ELSE line_total END) AS net_sales
  FROM recent JOIN l USING (family, doc_entry) GROUP BY card_code
),
bought AS (
  SELECT card_code, max(day) AS last_invoice, count(DISTINCT doc_entry) AS invoices
  FROM recent SEMI JOIN l USING (family, doc_entry) WHERE family = 'invoice' GROUP BY card_code
),
names AS (SELECT card_code, max(card_name) AS card_name FROM partners GROUP BY card_code)
SELECT b.card_code, n.card_name, b.last_invoice, DATE '2025-01-01' - b.last_invoice AS days_since, b.invoices,
  CAST(t.net_sales AS DECIMAL(38,6)) AS net_sales
FROM bought b JOIN totals t ON b.card_code IS NOT DISTINCT FROM t.card_code LEFT JOIN names n ON n.card_code = b.card_code
WHERE b.last_invoice <= DATE '2024-10-03'
