-- Fiscal year to date at each month end of 2024, against the previous fiscal year.
WITH cur AS (
  SELECT * FROM doc_headers WHERE family IN ('invoice', 'credit')
  QUALIFY row_number() OVER (PARTITION BY family, doc_entry ORDER BY update_date DESC, extracted_at DESC,
                             doc_num DESC, obj_type DESC NULLS LAST, card_code DESC NULLS LAST, u_card_code DESC NULLS LAST,
                             doc_type DESC NULLS LAST, canceled DESC NULLS LAST, doc_status DESC NULLS LAST, doc_date DESC NULLS LAST) = 1),
docs AS (
  SELECT CAST(doc_date AS DATE) AS d, family = 'invoice' AS inv, CASE WHEN canceled = 'C' THEN -1 ELSE 1 END AS sign,
         coalesce(doc_total, 0) - coalesce(vat_sum, 0) + coalesce(dpm_amnt, 0) - coalesce(total_expns, 0)
           - coalesce(round_dif, 0) AS value, coalesce(gros_profit, 0) AS profit,
         family = 'credit' AND doc_entry IN (SELECT doc_entry FROM doc_lines WHERE family = 'credit' AND base_type = 203) AS out
  FROM cur),
years AS (SELECT fiscal_year, CAST(min(start_date) AS DATE) AS lo FROM fiscal_periods GROUP BY fiscal_year),
ends AS (SELECT CAST(last_day(make_date(2024, m, 1)) AS DATE) AS period_end FROM range(1, 13) r(m)),
now AS (SELECT period_end, max(struct_pack(lo := lo, fy := fiscal_year)) AS y FROM ends LEFT JOIN years ON lo <= period_end GROUP BY ALL),
spans AS (SELECT period_end, y.fy AS fiscal_year, y.lo AS lo, (SELECT max(lo) FROM years WHERE lo < y.lo) AS plo,
                 CAST(period_end - INTERVAL 1 YEAR AS DATE) AS phi FROM now)
SELECT period_end, fiscal_year,
  CAST(coalesce(sum(CASE WHEN d BETWEEN lo AND period_end THEN CASE WHEN inv THEN value * sign WHEN out THEN 0 ELSE -value * sign END END), 0) AS DECIMAL(38,6)) AS ytd_sales,
  CAST(coalesce(sum(CASE WHEN d BETWEEN lo AND period_end THEN CASE WHEN inv THEN profit * sign WHEN out THEN 0 ELSE -profit * sign END END), 0) AS DECIMAL(38,6)) AS ytd_profit,
  count(CASE WHEN inv AND d BETWEEN lo AND period_end THEN 1 END) AS ytd_invoices,
  count(CASE WHEN NOT inv AND d BETWEEN lo AND period_end THEN 1 END) AS ytd_credits,
  CAST(coalesce(sum(CASE WHEN d BETWEEN plo AND phi THEN CASE WHEN inv THEN value * sign WHEN out THEN 0 ELSE -value * sign END END), 0) AS DECIMAL(38,6)) AS pytd_sales,
  CAST(coalesce(sum(CASE WHEN d BETWEEN plo AND phi THEN CASE WHEN inv THEN profit * sign WHEN out THEN 0 ELSE -profit * sign END END), 0) AS DECIMAL(38,6)) AS pytd_profit,
  count(CASE WHEN inv AND d BETWEEN plo AND phi THEN 1 END) AS pytd_invoices,
  count(CASE WHEN NOT inv AND d BETWEEN plo AND phi THEN 1 END) AS pytd_credits
FROM spans LEFT JOIN docs ON d BETWEEN coalesce(plo, lo) AND period_end
GROUP BY period_end, fiscal_year
