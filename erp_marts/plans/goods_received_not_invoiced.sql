-- Receipt lines not invoiced in full by the end of 2024.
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
h AS (SELECT family, doc_entry, CAST(doc_date AS DATE) AS day, card_code FROM cur WHERE canceled = 'N'),
l AS (
  SELECT family, doc_entry, line_num, max(item_code) AS item_code, max(quantity) AS quantity, max(price) AS price, max(rate) AS rate, max(base_type) AS base_type, max(base_entry) AS base_entry, max(base_line) AS base_line
  FROM doc_lines GROUP BY ALL
),
r AS (SELECT * FROM l JOIN h USING (family, doc_entry)),
i AS (
  SELECT base_entry, base_line, sum(quantity) AS invoiced FROM r
  WHERE family = 'purchase_invoice' AND base_type = 20 AND day <= DATE '2024-12-31' GROUP BY ALL
)
SELECT r.doc_entry, r.line_num, r.card_code, p.card_name AS vendor_name, r.item_code, r.day AS received_on,
  r.quantity AS received, coalesce(invoiced, 0) AS invoiced, r.quantity - coalesce(invoiced, 0) AS open_quantity,
  CAST(r.quantity - coalesce(invoiced, 0) AS DOUBLE) * CAST(r.price AS DOUBLE)
    * CASE WHEN r.rate = 0 THEN 1 ELSE CAST(r.rate AS DOUBLE) END AS open_value,
  date_diff('day', r.day, DATE '2024-12-31') AS age_days
FROM r LEFT JOIN i ON i.base_entry = r.doc_entry AND i.base_line = r.line_num
LEFT JOIN partners p ON p.card_code = r.card_code
WHERE r.family = 'goods_receipt' AND r.day <= DATE '2024-12-31' AND r.quantity > coalesce(invoiced, 0)
