-- Landed-cost allocation for purchases dated 2024-01-01 to 2024-12-31, through up to five cost documents.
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
l AS (SELECT DISTINCT * FROM doc_lines),
ct AS (SELECT DISTINCT code AS alc_code, name AS alc_name FROM code_lookups WHERE kind = 'cost_type'),
st AS (SELECT family AS sf, doc_entry AS se, doc_total - vat_sum AS net_total FROM cur
       WHERE family IN ('goods_receipt', 'purchase_invoice') AND CAST(doc_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
si AS (SELECT DISTINCT l.family AS sf, l.doc_entry AS se, l.item_code FROM l WHERE l.family IN ('goods_receipt', 'purchase_invoice')),
s AS (SELECT si.*, st.net_total FROM si JOIN st USING (sf, se)),
lc AS (SELECT doc_entry, base_type, base_entry, item_code, trget_entry, fob_value FROM l WHERE family = 'landed_cost'),
lch AS (SELECT doc_entry, landed_costs FROM cur WHERE family = 'landed_cost'),
known AS (SELECT DISTINCT doc_entry FROM (SELECT doc_entry, unnest(landed_costs) AS c FROM lch) WHERE c.alc_code IN (SELECT alc_code FROM ct)),
c AS (
  SELECT s.sf, s.se, s.item_code, s.net_total,
    h1.doc_entry AS d1, h1.fob_value AS f1, h1.trget_entry AS t1,
    h2.doc_entry AS d2, h2.fob_value AS f2, h2.trget_entry AS t2,
    h3.doc_entry AS d3, h3.fob_value AS f3, h3.trget_entry AS t3,
    h4.doc_entry AS d4, h4.fob_value AS f4, h4.trget_entry AS t4,
    h5.doc_entry AS d5, h5.fob_value AS f5
  FROM s
  JOIN lc h1 ON h1.base_type = CASE WHEN s.sf = 'goods_receipt' THEN 20 ELSE 18 END AND h1.base_entry = s.se
    AND h1.item_code = s.item_code AND h1.doc_entry IN (SELECT doc_entry FROM known)
  LEFT JOIN lc h2 ON h2.base_type = 69 AND h2.base_entry = h1.doc_entry AND h2.item_code = s.item_code
  LEFT JOIN lc h3 ON h3.base_type = 69 AND h3.base_entry = h2.doc_entry AND h3.item_code = s.item_code
  LEFT JOIN lc h4 ON h4.base_type = 69 AND h4.base_entry = h3.doc_entry AND h4.item_code = s.item_code
  LEFT JOIN lc h5 ON h5.base_type = 69 AND h5.base_entry = h4.doc_entry AND h5.item_code = s.item_code
),
p AS (
  SELECT *, CASE WHEN t4 IS NOT NULL THEN 5 WHEN t3 IS NOT NULL THEN 4 WHEN t2 IS NOT NULL THEN 3
                 WHEN d2 IS NOT NULL THEN 2 ELSE 1 END AS hop FROM c
),
a AS (
  SELECT sf, se, item_code, net_total, hop,
    CASE hop WHEN 1 THEN d1 WHEN 2 THEN d2 WHEN 3 THEN d3 WHEN 4 THEN d4 ELSE d5 END AS lc_doc_entry,
    CASE hop WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 WHEN 4 THEN f4 ELSE f5 END AS fob_value
  FROM p
),
costs AS (SELECT doc_entry AS lc_doc_entry, c.alc_code AS alc_code, c.cost_sum AS cost_sum
          FROM (SELECT doc_entry, unnest(landed_costs) AS c FROM lch))
SELECT DISTINCT a.sf AS start_family, a.se AS start_doc_entry, a.item_code, CAST(a.hop AS INTEGER) AS hop, a.lc_doc_entry,
  costs.alc_code, ct.alc_name, a.fob_value, costs.cost_sum,
  CASE WHEN a.net_total <> 0 THEN CAST(a.fob_value AS DOUBLE) / CAST(a.net_total AS DOUBLE) * CAST(costs.cost_sum AS DOUBLE) END AS freight
FROM a JOIN costs ON costs.lc_doc_entry = a.lc_doc_entry JOIN ct ON ct.alc_code = costs.alc_code
