-- Current stock by item, warehouse, kind and receipt date with age at 2025-01-01 12:00.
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
h AS (SELECT family, doc_entry FROM cur WHERE canceled = 'N'
      AND family IN ('goods_receipt', 'return', 'purchase_invoice', 'delivery', 'invoice')),
l AS (SELECT DISTINCT * FROM doc_lines WHERE item_code IS NOT NULL AND no_invtry_mv = 'N'
      AND item_code IN (SELECT item_code FROM products WHERE inventory_item = 'Y')),
mv AS (
  SELECT l.*, CASE WHEN l.family IN ('goods_receipt', 'return') OR (l.family = 'purchase_invoice' AND l.base_type IS NULL)
                   THEN 'in' ELSE 'out' END AS direction
  FROM l JOIN h ON h.family = l.family AND h.doc_entry = l.doc_entry
  WHERE l.family IN ('goods_receipt', 'return', 'delivery', 'invoice')
     OR (l.family = 'purchase_invoice' AND l.base_type IS NULL)
),
sm AS (SELECT family, doc_entry, line_num, CAST(doc_date AS DATE) AS move_date, item_code, whs_code, direction,
         unnest(serials) AS serial FROM mv WHERE serials IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY serial ORDER BY move_date DESC, doc_entry DESC, line_num DESC,
             CASE WHEN direction = 'in' THEN 0 ELSE 1 END DESC, family DESC, item_code DESC NULLS LAST, whs_code DESC NULLS LAST) AS rn FROM sm),
latest AS (SELECT * FROM ranked WHERE rn = 1),
serial_stock AS (SELECT item_code, whs_code, 'serial' AS kind, move_date AS received, CAST(1 AS DECIMAL(19,6)) AS qty
                 FROM latest WHERE direction = 'in'),
bal AS (SELECT item_code, whs_code, sum(CASE WHEN direction = 'in' THEN quantity ELSE -quantity END) AS qty FROM mv GROUP BY ALL),
plain AS (SELECT b.item_code, b.whs_code, 'stock' AS kind, CAST(coalesce(p.last_purchase_date, p.created_at) AS DATE) AS received, b.qty
          FROM bal b JOIN products p ON p.item_code = b.item_code
          WHERE b.qty > 0 AND p.serial_managed = 'N' AND p.batch_managed = 'N'),
st AS (SELECT item_code, whs_code, kind, received, CAST(sum(qty) AS DECIMAL(38,6)) AS quantity
       FROM (SELECT * FROM serial_stock UNION ALL SELECT * FROM plain) GROUP BY ALL),
whs AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'warehouse' GROUP BY code),
brands AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'brand' GROUP BY code)
SELECT st.item_code, p.item_name, g.group_name, b.name AS brand_name, st.whs_code, w.name AS whs_name, st.kind, st.received,
  st.quantity,
  CAST(round_even(epoch(TIMESTAMP '2025-01-01 12:00:00' - CAST(st.received AS TIMESTAMP)) / 86400.0, 0) AS INTEGER) AS age_days
FROM st JOIN whs w ON w.code = st.whs_code JOIN products p ON p.item_code = st.item_code
JOIN item_groups g ON g.group_code = p.group_code JOIN brands b ON b.code = CAST(p.brand_code AS VARCHAR)
