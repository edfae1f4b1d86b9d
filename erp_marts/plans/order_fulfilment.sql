-- Delivered and invoiced quantity per order line, and whether it was complete on time.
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
  SELECT family, doc_entry, line_num, max(item_code) AS item_code, max(quantity) AS quantity, max(ship_date) AS ship_date, max(base_type) AS base_type, max(base_entry) AS base_entry, max(base_line) AS base_line
  FROM doc_lines GROUP BY ALL
),
r AS (SELECT * FROM l JOIN h USING (family, doc_entry)),
f AS (SELECT * FROM r WHERE family IN ('delivery', 'invoice') AND base_type = 17),
o AS (SELECT * FROM r WHERE family = 'order'),
reached AS (
  SELECT o.doc_entry, o.line_num, a.day
  FROM o JOIN f a ON a.base_entry = o.doc_entry AND a.base_line = o.line_num
  JOIN f b ON b.base_entry = o.doc_entry AND b.base_line = o.line_num AND b.day <= a.day
  GROUP BY o.doc_entry, o.line_num, o.quantity, a.day, a.family, a.doc_entry, a.line_num
  HAVING sum(b.quantity) >= o.quantity
),
done AS (SELECT doc_entry, line_num, min(day) AS completed_on FROM reached GROUP BY ALL),
sums AS (
  SELECT base_entry, base_line, min(day) AS first_on,
    coalesce(sum(quantity) FILTER (family = 'delivery'), 0) AS delivered,
    coalesce(sum(quantity) FILTER (family = 'invoice'), 0) AS invoiced
  FROM f GROUP BY ALL
)
SELECT o.doc_entry, o.line_num, o.item_code, o.quantity AS ordered, coalesce(delivered, 0) AS delivered,
  coalesce(invoiced, 0) AS invoiced,
  greatest(o.quantity - coalesce(delivered, 0) - coalesce(invoiced, 0), 0) AS open_quantity,
  first_on, completed_on,
  CASE WHEN o.ship_date IS NOT NULL THEN coalesce(completed_on <= CAST(o.ship_date AS DATE), false) END AS on_time
FROM o LEFT JOIN sums ON sums.base_entry = o.doc_entry AND sums.base_line = o.line_num
LEFT JOIN done ON done.doc_entry = o.doc_entry AND done.line_num = o.line_num
