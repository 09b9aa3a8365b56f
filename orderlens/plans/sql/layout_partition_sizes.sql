-- Rows and distinct companies per operation type and status day.
SELECT operation_type, CAST(status_at AS DATE) AS status_day,
       COUNT(*) AS rows, COUNT(DISTINCT company_id) AS distinct_companies
FROM order_facts
GROUP BY 1, 2
