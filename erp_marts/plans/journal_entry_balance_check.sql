-- Ledger entries whose debit and credit totals differ.
SELECT trans_id, count(*) AS lines, CAST(sum(coalesce(debit, 0)) AS DECIMAL(38,6)) AS debit,
  CAST(sum(coalesce(credit, 0)) AS DECIMAL(38,6)) AS credit,
  CAST(sum(coalesce(debit, 0)) - sum(coalesce(credit, 0)) AS DECIMAL(38,6)) AS difference
FROM journal_lines GROUP BY trans_id HAVING sum(coalesce(debit, 0)) <> sum(coalesce(credit, 0))
