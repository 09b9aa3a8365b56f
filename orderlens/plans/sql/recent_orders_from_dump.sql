-- The report over the typed text export.
WITH typed AS (
SELECT order_id, company_id, operation_type, reference_no, status_id,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             AND NOT starts_with(created_at, '0000-')
            THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
       CASE WHEN regexp_full_match(status_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             AND NOT starts_with(status_at, '0000-')
            THEN TRY_CAST(status_at AS TIMESTAMP) END AS status_at
FROM order_dump
)
SELECT concat_ws('_', c.company_code, o.reference_no) AS order_label,
       CAST(o.created_at AS DATE) AS created_date,
       c.company_code,
       o.order_id,
       o.reference_no,
       o.status_id,
       CAST(o.status_at AS DATE) AS status_date
FROM typed o
JOIN companies c ON c.company_id = o.company_id
WHERE o.operation_type = 1
  AND o.company_id IN (45, 46, 47, 48, 212)
  AND o.status_at >= TIMESTAMP '2026-09-01 00:00:00'
  AND o.status_at < TIMESTAMP '2026-09-16 00:00:00'
