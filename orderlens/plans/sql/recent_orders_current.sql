-- The report over each order's latest row (greatest status time, NULL last).
WITH latest AS (
    SELECT * FROM order_facts
    WHERE order_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY status_at DESC NULLS LAST, company_id DESC NULLS LAST,
        operation_type DESC NULLS LAST, reference_no DESC NULLS LAST, status_id DESC NULLS LAST,
        created_at DESC NULLS LAST) = 1
)
SELECT concat_ws('_', c.company_code, o.reference_no) AS order_label,
       CAST(o.created_at AS DATE) AS created_date,
       c.company_code,
       o.order_id,
       o.reference_no,
       o.status_id,
       CAST(o.status_at AS DATE) AS status_date
FROM latest o
JOIN companies c ON c.company_id = o.company_id
WHERE o.operation_type = 1
  AND o.company_id IN (45, 46, 47, 48, 212)
  AND o.status_at >= TIMESTAMP '2026-09-01 00:00:00'
  AND o.status_at < TIMESTAMP '2026-09-16 00:00:00'
