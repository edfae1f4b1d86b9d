-- Punch store after all runs: each distinct punch once with its earliest upload.
SELECT badge_id, punch_date, punch_time, device_id, min(uploaded_at) AS uploaded_at FROM punches GROUP BY ALL
