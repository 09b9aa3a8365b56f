-- Rows entering the report between the runs of 2026-09-14 and 2026-09-15
-- (status on 2026-09-15) and rows leaving it (status on 2026-08-31).
SELECT concat_ws('_', c.company_code, o.reference_no) AS order_label,
       CAST(o.created_at AS DATE) AS created_date,
       c.company_code,
       o.order_id,
       o.reference_no,
       o.status_id,
       CAST(o.status_at AS DATE) AS status_date,
       CASE WHEN o.status_at >= TIMESTAMP '2026-09-15 00:00:00' THEN 'entered' ELSE 'left' END AS change
FROM order_facts o
JOIN companies c ON c.company_id = o.company_id
WHERE o.operation_type = 1
  AND o.company_id IN (45, 46, 47, 48, 212)
  AND ((o.status_at >= TIMESTAMP '2026-09-15 00:00:00' AND o.status_at < TIMESTAMP '2026-09-16 00:00:00')
    OR (o.status_at >= TIMESTAMP '2026-08-31 00:00:00' AND o.status_at < TIMESTAMP '2026-09-01 00:00:00'))
