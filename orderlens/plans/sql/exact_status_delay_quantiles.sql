-- Exact 0.5 and 0.9 quantiles of hours from creation to status per
-- operation type; the job estimates them.
SELECT operation_type,
       COUNT(*) AS rows,
       quantile_disc(epoch(status_at - created_at) / 3600.0, 0.5) AS p50_hours,
       quantile_disc(epoch(status_at - created_at) / 3600.0, 0.9) AS p90_hours
FROM order_facts
WHERE operation_type IS NOT NULL AND created_at IS NOT NULL AND status_at IS NOT NULL
  AND status_at >= created_at AND status_at < TIMESTAMP '2027-01-01 00:00:00'
GROUP BY operation_type
