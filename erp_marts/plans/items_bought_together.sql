-- Items that share at least two invoices.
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
b AS (
  SELECT DISTINCT doc_entry, item_code FROM doc_lines
  WHERE family = 'invoice' AND item_code IS NOT NULL
    AND doc_entry IN (SELECT doc_entry FROM cur WHERE family = 'invoice' AND canceled = 'N')
),
n AS (SELECT item_code, count(*) AS n FROM b GROUP BY ALL)
SELECT x.item_code AS item_a, y.item_code AS item_b, count(*) AS together, any_value(nx.n) AS invoices_a,
  any_value(ny.n) AS invoices_b, count(*) / any_value(nx.n) AS confidence,
  count(*) * (SELECT count(DISTINCT doc_entry) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.doc_entry = y.doc_entry AND x.item_code < y.item_code
JOIN n nx ON nx.item_code = x.item_code JOIN n ny ON ny.item_code = y.item_code
GROUP BY x.item_code, y.item_code HAVING count(*) >= 2
