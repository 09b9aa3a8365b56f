-- Companies whose lower-cased code matches the pattern '%a_s%'.
SELECT company_id, company_code
FROM companies
WHERE lower(company_code) LIKE '%a_s%'
