-- Full copy of the partner master, load-stamped.
SELECT *, TIMESTAMP '2025-07-01 00:00:00' AS loaded_at FROM partners
