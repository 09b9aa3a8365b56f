-- Companies whose code contains 'sur', case and accents ignored.
SELECT company_id, company_code
FROM companies
WHERE contains(lower(strip_accents(company_code)), 'sur')
