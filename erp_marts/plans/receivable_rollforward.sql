-- Monthly receivable roll-forward per customer.
WITH m AS (SELECT short_name AS customer, CAST(date_trunc('month', ref_date) AS DATE) AS month,
             CAST(sum(coalesce(debit, 0)) AS DECIMAL(38,6)) AS debit, CAST(sum(coalesce(credit, 0)) AS DECIMAL(38,6)) AS credit
           FROM journal_lines WHERE account = '131100' GROUP BY ALL),
o AS (SELECT a.customer, a.month, CAST(coalesce(sum(b.debit - b.credit), 0) AS DECIMAL(38,6)) AS opening
      FROM m a LEFT JOIN m b ON b.customer = a.customer AND b.month < a.month GROUP BY ALL)
SELECT m.customer, m.month, o.opening, m.debit, m.credit, CAST(o.opening + m.debit - m.credit AS DECIMAL(38,6)) AS closing
FROM m JOIN o USING (customer, month)
