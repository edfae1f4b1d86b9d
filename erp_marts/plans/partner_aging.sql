-- Receivables and payables per partner as of 2024-06-30 in four due-date bands.
WITH p AS (SELECT card_code, card_name, card_type FROM partners WHERE card_type IN ('C', 'S')),
jl AS (SELECT j.*, p.card_name, p.card_type FROM journal_lines j JOIN p ON p.card_code = j.short_name
       WHERE j.ref_date <= TIMESTAMP '2024-06-30'),
r AS (SELECT trans_id, trans_row_id, is_credit, sum(recon_sum) AS r, sum(recon_sum_fc) AS rf
      FROM reconciliations WHERE recon_date > TIMESTAMP '2024-06-30' GROUP BY ALL),
items AS (
  SELECT jl.short_name AS card_code, jl.card_name, jl.card_type, jl.due_date,
    CASE WHEN r.is_credit = 'C' THEN r.r - jl.bal_due_cred WHEN r.is_credit = 'D' THEN r.r + jl.bal_due_deb
         ELSE jl.bal_due_deb - jl.bal_due_cred END AS amount,
    CASE WHEN r.is_credit = 'C' THEN (jl.bal_fc_cred <> -r.rf OR jl.bal_due_cred <> -r.r)
         WHEN r.is_credit = 'D' THEN (jl.bal_fc_deb <> -r.rf OR jl.bal_due_deb <> -r.r)
         ELSE (jl.bal_due_deb <> jl.bal_due_cred OR jl.bal_fc_deb <> jl.bal_fc_cred) END AS kept
  FROM jl LEFT JOIN r ON r.trans_id = jl.trans_id AND r.trans_row_id = jl.line_id
),
a AS (SELECT *, date_diff('day', CAST(due_date AS DATE), DATE '2024-06-30') AS age FROM items WHERE kept AND amount <> 0)
SELECT card_code, card_name, card_type,
  CAST(sum(amount) AS DECIMAL(38,6)) AS total,
  CAST(coalesce(sum(CASE WHEN age < 0 THEN amount END), 0) AS DECIMAL(38,6)) AS not_due,
  CAST(coalesce(sum(CASE WHEN age BETWEEN 0 AND 8 THEN amount END), 0) AS DECIMAL(38,6)) AS d0_8,
  CAST(coalesce(sum(CASE WHEN age BETWEEN 9 AND 30 THEN amount END), 0) AS DECIMAL(38,6)) AS d9_30,
  CAST(coalesce(sum(CASE WHEN age > 30 THEN amount END), 0) AS DECIMAL(38,6)) AS over_30
FROM a GROUP BY ALL
