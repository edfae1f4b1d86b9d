-- Ten customers with the highest net invoiced value per region and year.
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
h AS (SELECT * FROM cur WHERE family IN ('invoice', 'credit') AND canceled = 'N' AND u_card_code IS NOT NULL),
l AS (SELECT DISTINCT * FROM doc_lines WHERE family IN ('invoice', 'credit')),
c AS (
  SELECT h.u_card_code AS customer_code, CAST(year(h.doc_date) AS INTEGER) AS year,
    CAST(sum(CASE WHEN l.family = 'credit' THEN -l.line_total ELSE l.line_total END) AS DECIMAL(38,6)) AS net
  FROM l JOIN h ON l.family = h.family AND l.doc_entry = h.doc_entry GROUP BY ALL
),
r AS (
  SELECT t.region_name, c.year, c.customer_code, c.net,
    row_number() OVER (PARTITION BY t.region_name, c.year ORDER BY c.net DESC, c.customer_code ASC) AS rank
  FROM c LEFT JOIN partners p ON p.card_code = c.customer_code LEFT JOIN territories t ON t.territory = p.terr_id
)
SELECT region_name, year, CAST(rank AS INTEGER) AS rank, customer_code, net FROM r WHERE rank <= 10
