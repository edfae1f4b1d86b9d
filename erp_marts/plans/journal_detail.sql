-- Ledger lines with cleaned memos, cost dimensions, location, voucher label and contra-partner name.
WITH ty AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'object_type' GROUP BY code),
wh AS (SELECT code, min(name) AS name FROM code_lookups WHERE kind = 'warehouse' GROUP BY code)
SELECT j.trans_id, j.line_id, j.ref_date, j.account, j.short_name, j.contra_act, p.card_name AS contra_name,
  coalesce(j.debit, 0) AS debit, coalesce(j.credit, 0) AS credit,
  translate(j.line_memo, chr(9) || chr(10) || chr(13), '') AS line_memo,
  coalesce(j.ocr_code2, '') AS ocr_code2, coalesce(j.ocr_code3, '') AS ocr_code3,
  coalesce(wh.name, '') AS location_name, CAST(j.trans_type AS VARCHAR) || ' ' || ty.name AS so_ct
FROM journal_lines j LEFT JOIN ty ON ty.code = CAST(j.trans_type AS VARCHAR)
LEFT JOIN wh ON wh.code = j.profit_code LEFT JOIN partners p ON p.card_code = j.contra_act
