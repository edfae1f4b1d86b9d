-- Timesheet of 2024-11-01 to 2024-11-15 for every employee.
WITH d AS (SELECT badge_id, CAST(punch_date AS DATE) AS dates, min(punch_time) AS checkin,
             CASE WHEN max(punch_time) <> min(punch_time) THEN max(punch_time) END AS checkout
           FROM punches WHERE punch_date BETWEEN TIMESTAMP '2024-11-01' AND TIMESTAMP '2024-11-15' GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-11-01', DATE '2024-11-15', INTERVAL 1 DAY)) AS DATE) AS dates)
SELECT e.emp_id, e.full_name, e.badge_name, days.dates,
  ['Hai', 'Ba', 'Tư', 'Năm', 'Sáu', 'Bảy', 'Chủ Nhật'][isodow(days.dates)] AS day_label,
  strftime(d.checkin, '%H:%M') AS checkin, strftime(d.checkout, '%H:%M') AS checkout,
  CASE WHEN d.checkout IS NOT NULL THEN (sign(date_diff('minute', date_trunc('minute', d.checkin), date_trunc('minute', d.checkout)) - 60) * ((abs(date_diff('minute', date_trunc('minute', d.checkin), date_trunc('minute', d.checkout)) - 60) * 10 + 30) // 60) / 10.0) END AS working_hour
FROM employees e CROSS JOIN days LEFT JOIN d ON d.badge_id = e.emp_id AND d.dates = days.dates
