-- Documents since 2022 whose total differs by more than 1.5 from lines, discount, expenses, down payment and rounding.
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
l AS (SELECT DISTINCT * FROM doc_lines
      WHERE doc_date >= TIMESTAMP '2021-07-01'),
gross AS (SELECT family, doc_entry, CAST(sum(gtotal) AS DOUBLE) AS gross FROM l GROUP BY ALL),
x AS (
  SELECT c.family, c.doc_entry, CAST(c.doc_date AS DATE) AS doc_date, coalesce(CAST(doc_total AS DOUBLE), 0) AS doc_total,
    coalesce(gross, 0) * (1 - coalesce(CAST(disc_prcnt AS DOUBLE), 0) / 100) + coalesce(CAST(total_expns AS DOUBLE), 0)
      + coalesce(CAST(round_dif AS DOUBLE), 0) - coalesce(CAST(dpm_amnt AS DOUBLE), 0) AS expected
  FROM cur c LEFT JOIN gross g ON g.family = c.family AND g.doc_entry = c.doc_entry
  WHERE CAST(c.doc_date AS DATE) >= DATE '2022-01-01'
)
SELECT *, doc_total - expected AS difference FROM x WHERE abs(doc_total - expected) > 1.5
