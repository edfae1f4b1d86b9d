-- Period KPIs per month end of 2024 with year-, prior-year-, month- and prior-month-to-date windows.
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
h AS (SELECT * FROM cur WHERE family IN ('invoice', 'credit')),
ex AS (SELECT DISTINCT family, doc_entry FROM doc_lines WHERE family = 'credit' AND base_type = 203),
docs AS (
  SELECT CAST(h.doc_date AS DATE) AS d, h.family, ex.doc_entry IS NOT NULL AS excluded,
    (coalesce(doc_total, 0) - coalesce(vat_sum, 0) + coalesce(dpm_amnt, 0) - coalesce(total_expns, 0) - coalesce(round_dif, 0))
      * CASE WHEN canceled = 'C' THEN -1 ELSE 1 END AS value,
    coalesce(gros_profit, 0) * CASE WHEN canceled = 'C' THEN -1 ELSE 1 END AS profit
  FROM h LEFT JOIN ex ON ex.family = h.family AND ex.doc_entry = h.doc_entry
),
ends AS (SELECT CAST(last_day(m) AS DATE) AS period_end
         FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS m)),
w AS (
  SELECT period_end,
    DATE '2024-01-01' AS ytd_lo, period_end AS ytd_hi,
    DATE '2023-01-01' AS pytd_lo, CAST(period_end - INTERVAL 1 YEAR AS DATE) AS pytd_hi,
    CAST(date_trunc('month', period_end) AS DATE) AS mtd_lo, period_end AS mtd_hi,
    CAST(date_trunc('month', period_end) - INTERVAL 1 MONTH AS DATE) AS pm_lo,
    CAST(period_end - INTERVAL 1 MONTH AS DATE) AS pm_hi
  FROM ends
)
SELECT w.period_end,
  CAST(coalesce(sum(CASE WHEN d BETWEEN ytd_lo AND ytd_hi THEN CASE WHEN family = 'invoice' THEN value WHEN NOT excluded THEN -value ELSE 0 END END), 0) AS DECIMAL(38,6)) AS ytd_sales,
  CAST(coalesce(sum(CASE WHEN d BETWEEN ytd_lo AND ytd_hi THEN CASE WHEN family = 'invoice' THEN profit WHEN NOT excluded THEN -profit ELSE 0 END END), 0) AS DECIMAL(38,6)) AS ytd_profit,
  count(CASE WHEN d BETWEEN ytd_lo AND ytd_hi AND family = 'invoice' THEN 1 END) AS ytd_invoices,
  count(CASE WHEN d BETWEEN ytd_lo AND ytd_hi AND family = 'credit' THEN 1 END) AS ytd_credits,
  CAST(coalesce(sum(CASE WHEN d BETWEEN pytd_lo AND pytd_hi THEN CASE WHEN family = 'invoice' THEN value WHEN NOT excluded THEN -value ELSE 0 END END), 0) AS DECIMAL(38,6)) AS pytd_sales,
  CAST(coalesce(sum(CASE WHEN d BETWEEN pytd_lo AND pytd_hi THEN CASE WHEN family = 'invoice' THEN profit WHEN NOT excluded THEN -profit ELSE 0 END END), 0) AS DECIMAL(38,6)) AS pytd_profit,
  count(CASE WHEN d BETWEEN pytd_lo AND pytd_hi AND family = 'invoice' THEN 1 END) AS pytd_invoices,
  count(CASE WHEN d BETWEEN pytd_lo AND pytd_hi AND family = 'credit' THEN 1 END) AS pytd_credits,
  CAST(coalesce(sum(CASE WHEN d BETWEEN mtd_lo AND mtd_hi THEN CASE WHEN family = 'invoice' THEN value WHEN NOT excluded THEN -value ELSE 0 END END), 0) AS DECIMAL(38,6)) AS mtd_sales,
  CAST(coalesce(sum(CASE WHEN d BETWEEN mtd_lo AND mtd_hi THEN CASE WHEN family = 'invoice' THEN profit WHEN NOT excluded THEN -profit ELSE 0 END END), 0) AS DECIMAL(38,6)) AS mtd_profit,
  count(CASE WHEN d BETWEEN mtd_lo AND mtd_hi AND family = 'invoice' THEN 1 END) AS mtd_invoices,
  count(CASE WHEN d BETWEEN mtd_lo AND mtd_hi AND family = 'credit' THEN 1 END) AS mtd_credits,
  CAST(coalesce(sum(CASE WHEN d BETWEEN pm_lo AND pm_hi THEN CASE WHEN family = 'invoice' THEN value WHEN NOT excluded THEN -value ELSE 0 END END), 0) AS DECIMAL(38,6)) AS pm_sales,
  CAST(coalesce(sum(CASE WHEN d BETWEEN pm_lo AND pm_hi THEN CASE WHEN family = 'invoice' THEN profit WHEN NOT excluded THEN -profit ELSE 0 END END), 0) AS DECIMAL(38,6)) AS pm_profit,
  count(CASE WHEN d BETWEEN pm_lo AND pm_hi AND family = 'invoice' THEN 1 END) AS pm_invoices,
  count(CASE WHEN d BETWEEN pm_lo AND pm_hi AND family = 'credit' THEN 1 END) AS pm_credits
FROM w LEFT JOIN docs ON docs.d BETWEEN w.pytd_lo AND w.ytd_hi GROUP BY w.period_end
