-- Staged punch extract of 2024-11-15: row count and whether the table was replaced.
SELECT DATE '2024-11-15' AS day, count(*) AS rows, count(*) > 0 AS replaced
FROM punches WHERE CAST(punch_date AS DATE) = DATE '2024-11-15'
