-- Staff directory with cleaned names and company addresses.
SELECT emp_id, regexp_replace(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS full_name,
  badge_name, department, nullif(lower(regexp_replace(company_email, '^\s+|\s+$', '', 'g')), '') AS company_email,
  slp_code, is_active
FROM employees
