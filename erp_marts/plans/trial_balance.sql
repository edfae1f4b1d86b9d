-- Trial balance of accounts starting with 1 for 2024-01-01 to 2024-12-31.
WITH j AS (SELECT account, CAST(ref_date AS DATE) AS d, coalesce(debit, 0) AS dr, coalesce(credit, 0) AS cr
           FROM journal_lines WHERE starts_with(account, '1'))
SELECT account,
  CAST(coalesce(sum(CASE WHEN d < DATE '2024-01-01' THEN dr - cr END), 0) AS DECIMAL(38,6)) AS opening,
  CAST(coalesce(sum(CASE WHEN d BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' THEN dr END), 0) AS DECIMAL(38,6)) AS debit,
  CAST(coalesce(sum(CASE WHEN d BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' THEN cr END), 0) AS DECIMAL(38,6)) AS credit,
  CAST(coalesce(sum(CASE WHEN d <= DATE '2024-12-31' THEN dr - cr END), 0) AS DECIMAL(38,6)) AS closing
FROM j GROUP BY account HAVING count(CASE WHEN d BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' THEN 1 END) > 0
