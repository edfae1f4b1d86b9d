-- Customers and vendors whose master balance differs from their ledger open items.
WITH l AS (SELECT short_name, sum(coalesce(bal_due_deb, 0) - coalesce(bal_due_cred, 0)) AS o FROM journal_lines GROUP BY 1),
x AS (SELECT p.card_code, p.card_type, p.balance, CAST(coalesce(l.o, 0) AS DECIMAL(38,6)) AS ledger_open
      FROM partners p LEFT JOIN l ON l.short_name = p.card_code WHERE p.card_type IN ('C', 'S'))
SELECT *, CAST(balance - ledger_open AS DECIMAL(38,6)) AS difference FROM x WHERE balance <> ledger_open
