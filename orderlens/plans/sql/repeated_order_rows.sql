-- Full order rows occurring more than once, with their number of copies.
SELECT order_id, company_id, operation_type, reference_no, status_id, created_at, status_at,
       COUNT(*) AS copies
FROM order_facts
GROUP BY ALL
HAVING COUNT(*) >= 2
