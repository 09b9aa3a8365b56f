-- Report rows and distinct orders per exact client code and status date.
SELECT c.company_code,
       CAST(o.status_at AS DATE) AS status_date,
       COUNT(*) AS report_rows,
       COUNT(DISTINCT o.order_id) AS distinct_orders
FROM order_facts o
JOIN companies c ON c.company_id = o.company_id
WHERE o.operation_type = 1
  AND o.company_id IN (45, 46, 47, 48, 212)
  AND o.status_at >= TIMESTAMP '2026-09-01 00:00:00'
  AND o.status_at < TIMESTAMP '2026-09-16 00:00:00'
GROUP BY 1, 2
