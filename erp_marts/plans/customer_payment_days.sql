-- Amount-weighted and longest days from invoice posting to settlement per customer.
WITH inv AS (SELECT j.trans_id, j.line_id, j.short_name AS card_code, j.ref_date FROM journal_lines j
             JOIN partners p ON p.card_code = j.short_name AND p.card_type = 'C' WHERE j.trans_type = 13),
s AS (SELECT inv.card_code, r.recon_sum, date_diff('day', CAST(inv.ref_date AS DATE), CAST(r.recon_date AS DATE)) AS days
      FROM (SELECT DISTINCT * FROM reconciliations) r JOIN inv ON inv.trans_id = r.trans_id AND inv.line_id = r.trans_row_id)
SELECT card_code, count(*) AS settlements, CAST(sum(recon_sum) AS DECIMAL(38,6)) AS settled,
  CASE WHEN sum(recon_sum) <> 0 THEN CAST(sum(recon_sum * days) AS DOUBLE) / CAST(sum(recon_sum) AS DOUBLE) END AS avg_days,
  CAST(max(days) AS INTEGER) AS max_days
FROM s GROUP BY 1
