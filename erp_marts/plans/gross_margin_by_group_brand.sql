-- Yearly net sales, cost, profit and margin per item group and brand from margin lines since 2024-01-01.
WITH m AS (WITH cur AS (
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
h AS (SELECT * FROM cur WHERE family IN ('invoice', 'credit') AND canceled = 'N' AND doc_date >= TIMESTAMP '2024-01-01'),
l AS (SELECT DISTINCT * FROM doc_lines WHERE family IN ('invoice', 'credit')),
brands AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'brand' GROUP BY code),
b AS (
  SELECT l.*, h.doc_date AS h_doc_date, h.card_code AS h_card_code, h.slp_code AS h_slp_code,
         h.disc_prcnt AS h_disc, h.total_expns AS h_freight, g.group_name, br.name AS brand_name,
         l.stock_price * l.quantity AS cost_, l.inm_price * l.quantity AS gross_,
         CASE WHEN l.family = 'credit' THEN -1 ELSE 1 END AS sg
  FROM l JOIN h ON l.family = h.family AND l.doc_entry = h.doc_entry
  JOIN products p ON p.item_code = l.item_code
  JOIN item_groups g ON g.group_code = p.group_code
  JOIN brands br ON br.code = CAST(p.brand_code AS VARCHAR)
  WHERE h.slp_code IN (SELECT slp_code FROM employees WHERE slp_code IS NOT NULL)
    AND h.card_code IN (SELECT card_code FROM partners)
)
SELECT family, doc_entry, line_num, h_doc_date AS doc_date, h_card_code AS card_code, h_slp_code AS slp_code,
  item_code, group_name, brand_name,
  CAST(sg * quantity AS DECIMAL(38,6)) AS quantity,
  CAST(sg * line_total AS DECIMAL(38,6)) AS line_total,
  CAST(sg * CASE WHEN rate = 0 THEN line_total ELSE line_total / rate END AS DECIMAL(38,6)) AS equivalent_value,
  CAST(sg * CASE WHEN quantity = 0 AND cost_ = 0 THEN line_total ELSE gross_ END AS DECIMAL(38,6)) AS net_sales,
  CAST(sg * cost_ AS DECIMAL(38,6)) AS cost,
  CAST(sg * grss_profit AS DECIMAL(38,6)) AS grss_profit,
  CAST(CASE WHEN h_disc IS NOT NULL AND h_disc <> 0 THEN h_disc ELSE disc_prcnt END AS DECIMAL(38,6)) AS discount_pct,
  sg * CASE WHEN gross_ = 0 THEN 0.0 ELSE 100.0 * CAST(grss_profit AS DOUBLE) / CAST(gross_ AS DOUBLE) END AS margin_pct,
  CAST(h_freight AS DECIMAL(38,6)) AS freight
FROM b)
SELECT CAST(year(doc_date) AS INTEGER) AS year, group_name, brand_name,
  CAST(sum(net_sales) AS DECIMAL(38,6)) AS net_sales, CAST(sum(cost) AS DECIMAL(38,6)) AS cost,
  CAST(sum(grss_profit) AS DECIMAL(38,6)) AS grss_profit,
  CASE WHEN sum(net_sales) <> 0 THEN 100.0 * CAST(sum(grss_profit) AS DOUBLE) / CAST(sum(net_sales) AS DOUBLE) END AS margin_pct
FROM m GROUP BY ALL
