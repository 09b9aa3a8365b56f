-- Order rows whose company id has no company row.
SELECT * FROM order_facts o
WHERE o.company_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.company_id = o.company_id)
