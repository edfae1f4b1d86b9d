-- First and last punch per badge and day with names.
WITH d AS (SELECT badge_id, punch_date, min(punch_time) AS checkin, max(punch_time) AS last FROM punches GROUP BY ALL)
SELECT d.badge_id, e.full_name, e.badge_name, d.punch_date, d.checkin, CASE WHEN d.last <> d.checkin THEN d.last END AS checkout
FROM d LEFT JOIN employees e ON e.emp_id = d.badge_id
