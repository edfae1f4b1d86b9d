-- Typed customer classification sheet, one row per sheet row.
WITH v AS (SELECT nullif(regexp_replace(cust_code, '^\s+|\s+$', '', 'g'), '') AS cust_code,
  nullif(regexp_replace(cust_type, '^\s+|\s+$', '', 'g'), '') AS cust_type,
  nullif(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '') AS channel,
  nullif(regexp_replace(cust_group, '^\s+|\s+$', '', 'g'), '') AS cust_group,
  nullif(regexp_replace(class_key, '^\s+|\s+$', '', 'g'), '') AS class_key,
  nullif(regexp_replace(updated_time, '^\s+|\s+$', '', 'g'), '') AS updated_time,
  nullif(regexp_replace(check_unique, '^\s+|\s+$', '', 'g'), '') AS check_unique FROM customer_classes)
SELECT upper(cust_code) AS cust_code, cust_type, channel, cust_group, class_key,
  TRY_CAST(substr(updated_time, 1, 10) AS DATE) AS updated_time, TRY_CAST(check_unique AS INTEGER) AS check_unique,
  TIMESTAMP '2025-07-01 00:00:00' AS loaded_at
FROM v
