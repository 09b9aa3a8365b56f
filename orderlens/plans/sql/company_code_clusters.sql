-- Connected groups of company ids linked by codes equal at the primary level
-- of the ICU root collation (case and accents ignored).
WITH RECURSIVE nodes AS (
    SELECT DISTINCT company_id FROM companies WHERE company_id IS NOT NULL
), coded AS (
    SELECT DISTINCT company_id,
           regexp_extract(icu_sort_key(company_code, 'und'), '^((?:[0-9A-F]{2})*?)01', 1) AS k
    FROM companies
    WHERE company_id IS NOT NULL AND company_code IS NOT NULL AND company_code <> ''
), edges AS (
    SELECT DISTINCT a.company_id AS src, b.company_id AS dst
    FROM coded a JOIN coded b ON a.k = b.k
), reach(src, dst) AS (
    SELECT company_id, company_id FROM nodes
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
)
SELECT src AS company_id, MIN(dst) AS cluster_id, COUNT(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src
