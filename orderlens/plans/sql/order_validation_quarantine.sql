-- Order rows failing a validation rule, with the first rule they fail.
WITH known AS (SELECT DISTINCT company_id FROM companies WHERE company_id IS NOT NULL),
checked AS (
    SELECT o.*,
           CASE WHEN o.order_id IS NULL THEN 'null_order_id'
                WHEN o.company_id IS NULL THEN 'null_company'
                WHEN k.company_id IS NULL THEN 'orphan_company'
                WHEN o.operation_type IS NULL THEN 'null_type'
                WHEN o.status_at IS NULL THEN 'null_status_time'
                WHEN o.status_at >= TIMESTAMP '2027-01-01 00:00:00' THEN 'future_status'
                WHEN o.created_at IS NOT NULL AND o.status_at < o.created_at THEN 'status_before_creation'
           END AS reason
    FROM order_facts o LEFT JOIN known k ON k.company_id = o.company_id
)
SELECT order_id, company_id, operation_type, reference_no, status_id, created_at, status_at, reason
FROM checked WHERE reason IS NOT NULL
