-- Rebates per agreement: discounted orders as agreements of 365 days, net sales of the same customer in them.
WITH cur AS (
  SELECT * FROM doc_headers WHERE family IN ('order', 'invoice', 'credit')
  QUALIFY row_number() OVER (PARTITION BY family, doc_entry ORDER BY update_date DESC, extracted_at DESC,
                             doc_num DESC, obj_type DESC NULLS LAST, card_code DESC NULLS LAST, u_card_code DESC NULLS LAST,
                             doc_type DESC NULLS LAST, canceled DESC NULLS LAST, doc_status DESC NULLS LAST, doc_date DESC NULLS LAST) = 1),
agreements AS (
  SELECT doc_entry AS agreement_id, card_code, disc_prcnt AS pct, doc_total * doc_rate AS min_sales, CAST(doc_date AS DATE) AS lo
  FROM cur WHERE family = 'order' AND canceled = 'N' AND disc_prcnt > 0),
sales AS (
  SELECT h.card_code, CAST(h.doc_date AS DATE) AS d,
         coalesce(l.line_total, 0) * CASE WHEN coalesce(l.rate, 0) = 0 THEN 1 ELSE l.rate END
           * CASE WHEN h.family = 'credit' THEN -1 ELSE 1 END AS value
  FROM (SELECT DISTINCT * FROM doc_lines) l JOIN cur h ON h.family = l.family AND h.doc_entry = l.doc_entry
  WHERE h.family <> 'order' AND h.canceled = 'N'),
settled AS (
  SELECT agreement_id, a.card_code, pct, min_sales, sum(value) AS net
  FROM agreements a JOIN sales s ON s.card_code = a.card_code AND s.d BETWEEN a.lo AND a.lo + 364
  GROUP BY ALL)
SELECT agreement_id, card_code, CAST(net AS DOUBLE) AS net_sales, net >= min_sales AS reached,
       CASE WHEN net >= min_sales AND net > 0 THEN CAST(net AS DOUBLE) * CAST(pct AS DOUBLE) / 100 ELSE 0 END AS rebate
FROM settled
