-- Every order row with the date of its status time.
SELECT order_id, company_id, operation_type, reference_no, status_id, created_at, status_at,
       CAST(status_at AS DATE) AS status_day
FROM order_facts
