-- Typed target sheet rows; rows with an unreadable sales code, month or target are left out.
WITH typed AS (
  SELECT dealer_code, dealer_name, salesman,
    TRY_CAST(slp_code AS INTEGER) AS slp_code,
    CASE WHEN regexp_full_match(year_month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN date_trunc('month', TRY_CAST(year_month AS DATE))
         WHEN regexp_full_match(year_month, '[0-9]{1,2}/[0-9]{4}') THEN
           TRY_CAST(make_date(CAST(split_part(year_month, '/', 2) AS INTEGER), CAST(split_part(year_month, '/', 1) AS INTEGER), 1) AS DATE) END AS year_month,
    CASE WHEN regexp_full_match(target, '[0-9]{1,3}(,[0-9]{3})+') OR regexp_full_match(target, '[0-9]+')
         THEN CAST(replace(target, ',', '') AS DECIMAL(19,6)) END AS target,
    CASE WHEN regexp_full_match(dealer_target, '[0-9]{1,3}(,[0-9]{3})+') OR regexp_full_match(dealer_target, '[0-9]+')
         THEN CAST(replace(dealer_target, ',', '') AS DECIMAL(19,6)) END AS dealer_target
  FROM (SELECT regexp_replace(dealer_code, '^\s+|\s+$', '', 'g') AS dealer_code,
               regexp_replace(dealer_name, '^\s+|\s+$', '', 'g') AS dealer_name,
               regexp_replace(salesman, '^\s+|\s+$', '', 'g') AS salesman,
               regexp_replace(slp_code, '^\s+|\s+$', '', 'g') AS slp_code,
               regexp_replace(year_month, '^\s+|\s+$', '', 'g') AS year_month,
               regexp_replace(target, '^\s+|\s+$', '', 'g') AS target,
               regexp_replace(dealer_target, '^\s+|\s+$', '', 'g') AS dealer_target FROM sales_targets)
),
good AS (SELECT DISTINCT dealer_code, dealer_name, salesman, slp_code, CAST(year_month AS DATE) AS year_month, target, dealer_target
         FROM typed WHERE slp_code IS NOT NULL AND year_month IS NOT NULL AND target IS NOT NULL)
SELECT * FROM good
