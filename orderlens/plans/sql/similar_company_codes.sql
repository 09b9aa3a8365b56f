-- Pairs of companies whose codes, without case and accents, are one typing error apart.
WITH coded AS (
    SELECT DISTINCT company_id, company_code, trim(lower(strip_accents(company_code)), ' ') AS plain
    FROM companies WHERE company_id IS NOT NULL AND company_code IS NOT NULL
)
SELECT a.company_id, a.company_code, b.company_id AS similar_company_id, b.company_code AS similar_company_code
FROM coded a JOIN coded b ON a.company_id < b.company_id AND abs(length(a.plain) - length(b.plain)) <= 1
WHERE a.plain <> '' AND b.plain <> '' AND damerau_levenshtein(a.plain, b.plain) = 1
