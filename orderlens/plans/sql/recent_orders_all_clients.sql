-- The report for every company: type 1, status in the 15 days ending 2026-09-15.
SELECT concat_ws('_', c.company_code, o.reference_no) AS order_label,
       CAST(o.created_at AS DATE) AS created_date,
       c.company_code,
       o.order_id,
       o.reference_no,
       o.status_id,
       CAST(o.status_at AS DATE) AS status_date
FROM order_facts o
JOIN companies c ON c.company_id = o.company_id
WHERE o.operation_type = 1
  AND o.status_at >= TIMESTAMP '2026-09-01 00:00:00'
  AND o.status_at < TIMESTAMP '2026-09-16 00:00:00'
