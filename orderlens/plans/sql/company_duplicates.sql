-- Company ids with two or more rows.
SELECT company_id,
       COUNT(*) AS company_rows,
       COUNT(DISTINCT company_code) AS code_count,
       COUNT(DISTINCT coalesce(company_code, chr(0) || 'null')) = 1 AS exact_copies
FROM companies
WHERE company_id IS NOT NULL
GROUP BY company_id
HAVING COUNT(*) >= 2
