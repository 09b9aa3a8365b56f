-- Order rows of companies 45, 46, 47, 48 and 212, whatever their type or time.
SELECT * FROM order_facts WHERE company_id IN (45, 46, 47, 48, 212)
