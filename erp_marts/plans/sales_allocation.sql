-- Monthly net sales per salesperson before and after the time adjustments.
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
adj AS (
  SELECT DISTINCT TRY_CAST(trim(slp_code) AS INT) AS slp_code, upper(trim(cust_code)) AS customer,
    CAST(coalesce(try_strptime(trim(from_date), '%Y-%m-%d'), try_strptime(trim(from_date), '%d/%m/%Y')) AS DATE) AS from_date,
    TRY_CAST(trim(new_slp_code) AS INT) AS new_slp_code
  FROM sales_time_adjustments
),
d AS (
  SELECT h.family, h.doc_entry, h.slp_code, upper(trim(h.u_card_code)) AS customer, CAST(h.doc_date AS DATE) AS day,
    sum(CASE WHEN l.family = 'credit' THEN -l.line_total ELSE l.line_total END) AS net
  FROM cur h JOIN (SELECT DISTINCT * FROM doc_lines) l ON l.family = h.family AND l.doc_entry = h.doc_entry
  WHERE h.family IN ('invoice', 'credit') AND h.canceled = 'N' GROUP BY ALL
),
owned AS (
  SELECT d.slp_code, d.day, d.net, coalesce(a.new_slp_code, d.slp_code) AS owner
  FROM d LEFT JOIN adj a ON a.slp_code = d.slp_code AND a.customer = d.customer AND a.from_date <= d.day
    AND a.new_slp_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.family, d.doc_entry
    ORDER BY a.from_date DESC NULLS LAST, a.new_slp_code DESC NULLS LAST) = 1
),
sides AS (
  SELECT slp_code, day, net AS booked, 0 AS moved_in, CASE WHEN owner <> slp_code THEN net ELSE 0 END AS moved_out,
    0 AS allocated FROM owned
  UNION ALL
  SELECT owner, day, 0, CASE WHEN owner <> slp_code THEN net ELSE 0 END, 0, net FROM owned
)
SELECT slp_code, CAST(date_trunc('month', day) AS DATE) AS month, (month(day) - 1) % 3 + 1 AS month_of_quarter,
  sum(booked) AS booked, sum(moved_in) AS moved_in, sum(moved_out) AS moved_out, sum(allocated) AS allocated
FROM sides GROUP BY ALL
