-- Rows and distinct orders of the report per company and type, for look-backs of 1, 2 and 4 weeks.
SELECT o.company_id, o.operation_type, w.weeks, count(*) AS report_rows, count(DISTINCT o.order_id) AS distinct_orders
FROM order_facts o
JOIN companies c ON c.company_id = o.company_id
JOIN (VALUES (1, TIMESTAMP '2026-09-08'), (2, TIMESTAMP '2026-09-01'), (4, TIMESTAMP '2026-08-18')) w(weeks, start)
  ON o.status_at >= w.start AND o.status_at < TIMESTAMP '2026-09-16'
WHERE o.operation_type IS NOT NULL
GROUP BY ALL
