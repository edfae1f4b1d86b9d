-- Days present, without checkout and short per badge and month.
WITH d AS (SELECT badge_id, punch_date, min(punch_time) AS checkin,
             CASE WHEN max(punch_time) <> min(punch_time) THEN max(punch_time) END AS checkout FROM punches GROUP BY ALL)
SELECT badge_id, CAST(date_trunc('month', punch_date) AS DATE) AS month, count(*) AS present,
  count(*) FILTER (WHERE checkout IS NULL) AS no_checkout,
  count(*) FILTER (WHERE checkout IS NOT NULL AND
    (sign(date_diff('minute', date_trunc('minute', checkin), date_trunc('minute', checkout)) - 60) * ((abs(date_diff('minute', date_trunc('minute', checkin), date_trunc('minute', checkout)) - 60) * 10 + 30) // 60) / 10.0) < 8) AS short
FROM d GROUP BY ALL
