-- Exact distinct orders per company with a status in the window; the job
-- estimates these counts.
SELECT company_id, CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS distinct_orders
FROM order_facts
WHERE status_at >= TIMESTAMP '2026-09-01 00:00:00' AND status_at < TIMESTAMP '2026-09-16 00:00:00'
  AND company_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY company_id
