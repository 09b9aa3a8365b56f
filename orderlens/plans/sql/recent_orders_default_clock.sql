-- The report with the window ending on the current date.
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
  AND o.company_id IN (45, 46, 47, 48, 212)
  AND o.status_at >= CAST(current_date - 14 AS TIMESTAMP)
  AND o.status_at < CAST(current_date + 1 AS TIMESTAMP)
