-- Per run month, the difference between the sales known at its end and at the end of the month before, by document.
WITH docs AS (
  SELECT *, CAST(date_trunc('month', extracted_at) AS DATE) AS m FROM doc_headers WHERE family IN ('invoice', 'credit')),
runs AS (SELECT DISTINCT m AS run_month FROM docs),
known AS (
  SELECT run_month, family, doc_entry,
         max(struct_pack(u := update_date, e := extracted_at, sales_month := CAST(date_trunc('month', doc_date) AS DATE), slp_code := slp_code,
             amount := CASE WHEN canceled <> 'N' THEN 0 WHEN family = 'invoice' THEN doc_total - coalesce(vat_sum, 0)
                            ELSE coalesce(vat_sum, 0) - doc_total END)) AS v
  FROM runs JOIN docs ON m <= run_month GROUP BY run_month, family, doc_entry),
steps AS (
  SELECT run_month, v, lag(v) OVER (PARTITION BY family, doc_entry ORDER BY run_month) AS b FROM known),
changed AS (
  SELECT * FROM steps WHERE b IS NULL OR v.amount <> b.amount OR v.slp_code IS DISTINCT FROM b.slp_code OR v.sales_month <> b.sales_month),
sides AS (
  SELECT run_month, v.sales_month AS sales_month, v.slp_code AS slp_code, v.amount AS added, 0 AS taken_back FROM changed
  UNION ALL SELECT run_month, b.sales_month, b.slp_code, 0, b.amount FROM changed WHERE b IS NOT NULL)
SELECT run_month, sales_month, slp_code, CAST(sum(added) AS DECIMAL(38,6)) AS added, CAST(sum(taken_back) AS DECIMAL(38,6)) AS taken_back,
       CAST(sum(added) - sum(taken_back) AS DECIMAL(38,6)) AS change
FROM sides GROUP BY run_month, sales_month, slp_code HAVING sum(added) <> 0 OR sum(taken_back) <> 0
