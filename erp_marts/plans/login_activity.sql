-- First and last login per client and day, newest day first.
SELECT CAST(user_id AS VARCHAR) AS client, CAST(ts AS DATE) AS day, min(ts) AS first_login,
  CASE WHEN max(ts) <> min(ts) THEN max(ts) END AS last_login
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL ORDER BY day DESC, client ASC
