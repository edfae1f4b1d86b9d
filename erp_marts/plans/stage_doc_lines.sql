-- Distinct lines dated on or after 2021-07-01, load-stamped.
SELECT DISTINCT *, TIMESTAMP '2025-07-01 00:00:00' AS loaded_at FROM doc_lines WHERE doc_date >= TIMESTAMP '2021-07-01'
