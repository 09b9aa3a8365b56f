-- Company and reference pairs held by two or more distinct orders.
SELECT company_id, reference_no, COUNT(DISTINCT order_id) AS order_count
FROM order_facts
WHERE company_id IS NOT NULL AND reference_no IS NOT NULL AND reference_no <> ''
GROUP BY company_id, reference_no
HAVING COUNT(DISTINCT order_id) >= 2
