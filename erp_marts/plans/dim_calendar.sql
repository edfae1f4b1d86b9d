-- Day dimension over the whole years spanned by the document dates.
WITH span AS (SELECT CAST(date_trunc('year', min(doc_date)) AS DATE) AS lo,
                     CAST(date_trunc('year', max(doc_date)) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS hi FROM doc_headers),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
x AS (SELECT d, dayofweek(d) + 1 AS dow, CAST(d - (dayofweek(d)) * INTERVAL 1 DAY AS DATE) AS sun FROM days)
SELECT strftime(d, '%Y-%m-%d') AS dates, CAST(year(d) AS INTEGER) AS year, strftime(d, '%B') AS month_name,
  CAST(month(d) AS INTEGER) AS month_num, CAST(day(last_day(d)) AS INTEGER) AS days_ofmonth, CAST(day(d) AS INTEGER) AS day,
  CAST(floor((dayofyear(d) + 7 - dow) / 7) AS INTEGER) AS week, CAST(dow AS INTEGER) AS dayweek_number,
  strftime(d, '%A') AS weekday_name, strftime(d, '%Y-%m') AS yearmonth, strftime(sun, '%Y-%m-%d') AS week_sun,
  strftime(sun + INTERVAL 1 DAY, '%Y-%m-%d') AS week_mon,
  strftime(date_trunc('month', d) + INTERVAL 1 MONTH, '%Y-%m-%d') AS nextmonth,
  strftime(date_trunc('month', d) - INTERVAL 1 MONTH, '%Y-%m-%d') AS lastmonth,
  CAST(floor((dayofyear(d) + 7 - dow) / 7) AS INTEGER) AS weeknum_year,
  'Q' || CAST(quarter(d) AS VARCHAR) AS quarter, CAST(year(d) AS VARCHAR) || 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_num
FROM x
