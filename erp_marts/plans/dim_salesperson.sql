-- Salesperson dimension with cleaned names and company addresses.
SELECT slp_code,
  regexp_replace(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name,
  nullif(lower(regexp_replace(company_email, '^\s+|\s+$', '', 'g')), '') AS email, department, is_active
FROM employees WHERE slp_code IS NOT NULL
