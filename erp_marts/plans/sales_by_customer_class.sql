-- Yearly net invoiced value, customers and documents per customer type and channel.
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
cls AS (SELECT DISTINCT upper(nullif(regexp_replace(cust_code, '^\s+|\s+$', '', 'g'), '')) AS cust_code,
          nullif(regexp_replace(cust_type, '^\s+|\s+$', '', 'g'), '') AS cust_type,
          nullif(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '') AS channel FROM customer_classes),
d AS (SELECT h.family, h.doc_entry, h.card_code, CAST(year(h.doc_date) AS INTEGER) AS year,
        sum(CASE WHEN l.family = 'credit' THEN -l.line_total ELSE l.line_total END) AS value
      FROM (SELECT DISTINCT * FROM doc_lines WHERE family IN ('invoice', 'credit')) l
      JOIN cur h ON h.family = l.family AND h.doc_entry = l.doc_entry WHERE h.canceled = 'N' GROUP BY ALL)
SELECT d.year, c.cust_type, c.channel, CAST(coalesce(sum(d.value), 0) AS DECIMAL(38,6)) AS net_value,
  count(DISTINCT d.card_code) AS customers, count(DISTINCT (d.family, d.doc_entry)) AS documents
FROM d LEFT JOIN (SELECT * FROM cls WHERE cust_code IS NOT NULL) c ON c.cust_code = d.card_code GROUP BY ALL
