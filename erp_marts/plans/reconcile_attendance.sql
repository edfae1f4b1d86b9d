-- Person-days missing, extra or changed in the attendance copy uploaded up to 2024-06-30 23:59:59, for 2024-01-01 to 2024-06-30.
WITH p AS (SELECT * FROM punches WHERE CAST(punch_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
s AS (SELECT badge_id, punch_date, min(punch_time) AS checkin, CASE WHEN max(punch_time) <> min(punch_time) THEN max(punch_time) END AS checkout
      FROM p GROUP BY ALL),
t AS (SELECT badge_id, punch_date, min(punch_time) AS checkin, CASE WHEN max(punch_time) <> min(punch_time) THEN max(punch_time) END AS checkout
      FROM p WHERE uploaded_at <= TIMESTAMP '2024-06-30 23:59:59' GROUP BY ALL),
j AS (
  SELECT coalesce(s.badge_id, t.badge_id) AS badge_id, coalesce(s.punch_date, t.punch_date) AS punch_date,
    CASE WHEN t.badge_id IS NULL THEN 'missing' WHEN s.badge_id IS NULL THEN 'extra'
         WHEN s.checkin IS DISTINCT FROM t.checkin OR s.checkout IS DISTINCT FROM t.checkout THEN 'changed' END AS status,
    s.checkin AS source_checkin, s.checkout AS source_checkout, t.checkin AS target_checkin, t.checkout AS target_checkout
  FROM s FULL JOIN t ON s.badge_id = t.badge_id AND s.punch_date = t.punch_date
)
SELECT * FROM j WHERE status IS NOT NULL
