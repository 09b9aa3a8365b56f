-- Final output of the lookup stream: companies whose code contains 'sur'.
SELECT company_id, company_code
FROM companies
WHERE contains(lower(strip_accents(company_code)), 'sur')
