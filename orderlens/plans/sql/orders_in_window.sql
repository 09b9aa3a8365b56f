-- Order rows with a status time in the 15 days ending 2026-09-15.
SELECT * FROM order_facts
WHERE status_at >= TIMESTAMP '2026-09-01 00:00:00' AND status_at < TIMESTAMP '2026-09-16 00:00:00'
