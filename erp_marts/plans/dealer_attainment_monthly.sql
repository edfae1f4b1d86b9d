-- Monthly dealer target against the dealer's invoiced net value.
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
), typed AS (
  SELECT dealer_code, dealer_name, salesman,
    TRY_CAST(slp_code AS INTEGER) AS slp_code,
    CASE WHEN regexp_full_match(year_month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN date_trunc('month', TRY_CAST(year_month AS DATE))
         WHEN regexp_full_match(year_month, '[0-9]{1,2}/[0-9]{4}') THEN
           TRY_CAST(make_date(CAST(split_part(year_month, '/', 2) AS INTEGER), CAST(split_part(year_month, '/', 1) AS INTEGER), 1) AS DATE) END AS year_month,
    CASE WHEN regexp_full_match(target, '[0-9]{1,3}(,[0-9]{3})+') OR regexp_full_match(target, '[0-9]+')
         THEN CAST(replace(target, ',', '') AS DECIMAL(19,6)) END AS target,
    CASE WHEN regexp_full_match(dealer_target, '[0-9]{1,3}(,[0-9]{3})+') OR regexp_full_match(dealer_target, '[0-9]+')
         THEN CAST(replace(dealer_target, ',', '') AS DECIMAL(19,6)) END AS dealer_target
  FROM (SELECT regexp_replace(dealer_code, '^\s+|\s+$', '', 'g') AS dealer_code,
               regexp_replace(dealer_name, '^\s+|\s+$', '', 'g') AS dealer_name,
               regexp_replace(salesman, '^\s+|\s+$', '', 'g') AS salesman,
               regexp_replace(slp_code, '^\s+|\s+$', '', 'g') AS slp_code,
               regexp_replace(year_month, '^\s+|\s+$', '', 'g') AS year_month,
               regexp_replace(target, '^\s+|\s+$', '', 'g') AS target,
               regexp_replace(dealer_target, '^\s+|\s+$', '', 'g') AS dealer_target FROM sales_targets)
),
good AS (SELECT DISTINCT dealer_code, dealer_name, salesman, slp_code, CAST(year_month AS DATE) AS year_month, target, dealer_target
         FROM typed WHERE slp_code IS NOT NULL AND year_month IS NOT NULL AND target IS NOT NULL),
t AS (SELECT dealer_code, year_month, CAST(sum(dealer_target) AS DECIMAL(38,6)) AS dealer_target FROM good GROUP BY ALL),
a AS (SELECT h.u_card_code AS dealer_code, CAST(date_trunc('month', h.doc_date) AS DATE) AS year_month,
        sum(CASE WHEN l.family = 'credit' THEN -l.line_total ELSE l.line_total END) AS actual
      FROM (SELECT DISTINCT * FROM doc_lines WHERE family IN ('invoice', 'credit')) l
      JOIN cur h ON h.family = l.family AND h.doc_entry = l.doc_entry
      WHERE h.canceled = 'N' GROUP BY ALL)
SELECT t.dealer_code, t.year_month, t.dealer_target, CAST(coalesce(a.actual, 0) AS DECIMAL(38,6)) AS actual,
  CASE WHEN t.dealer_target <> 0 THEN 100.0 * CAST(coalesce(a.actual, 0) AS DOUBLE) / CAST(t.dealer_target AS DOUBLE) END AS attainment_pct
FROM t LEFT JOIN a ON a.dealer_code = t.dealer_code AND a.year_month = t.year_month
