-- Daily net sales per region over all document lines.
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
l AS (SELECT DISTINCT * FROM doc_lines),
h AS (SELECT family, doc_entry, u_card_code FROM cur WHERE canceled = 'N')
SELECT CAST(l.doc_date AS DATE) AS day, t.region_name,
  CAST(coalesce(sum(CASE WHEN l.family = 'invoice' THEN l.line_total WHEN l.family = 'credit' THEN -l.line_total ELSE 0 END), 0) AS DECIMAL(38,6)) AS net,
  count(*) AS lines
FROM l JOIN h ON h.family = l.family AND h.doc_entry = l.doc_entry
LEFT JOIN partners p ON p.card_code = h.u_card_code LEFT JOIN territories t ON t.territory = p.terr_id
GROUP BY ALL
