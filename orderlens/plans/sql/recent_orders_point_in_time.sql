-- The report as it read at the end of 2026-06-30: each order's last change by then, from the log and the order table.
WITH changes AS (
    SELECT order_id, status_id, status_at FROM order_status_history UNION ALL SELECT order_id, status_id, status_at FROM order_facts
), statuses AS (
    SELECT * FROM changes WHERE order_id IS NOT NULL AND status_at < TIMESTAMP '2026-07-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC, status_id DESC NULLS LAST) = 1
), orders AS (
    SELECT * FROM order_facts WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC NULLS LAST, company_id DESC NULLS LAST,
        operation_type DESC NULLS LAST, reference_no DESC NULLS LAST, status_id DESC NULLS LAST, created_at DESC NULLS LAST) = 1
)
SELECT concat_ws('_', c.company_code, o.reference_no) AS order_label, CAST(o.created_at AS DATE) AS created_date,
       c.company_code, o.order_id, o.reference_no, s.status_id, CAST(s.status_at AS DATE) AS status_date
FROM orders o JOIN statuses s USING (order_id) JOIN companies c ON c.company_id = o.company_id
WHERE o.operation_type = 1 AND o.company_id IN (45, 46, 47, 48, 212) AND s.status_at >= TIMESTAMP '2026-06-16'
