-- Candidate clients: company rows, distinct codes and type-1 order rows.
WITH ids AS (SELECT * FROM (VALUES (45), (46), (47), (48), (212)) t(company_id)),
comp AS (
    SELECT company_id, COUNT(*) AS company_rows, COUNT(DISTINCT company_code) AS code_count
    FROM companies GROUP BY company_id
),
typed AS (
    SELECT company_id, COUNT(*) AS type_orders FROM order_facts
    WHERE operation_type = 1 GROUP BY company_id
)
SELECT CAST(i.company_id AS BIGINT) AS company_id,
       coalesce(comp.company_rows, 0) AS company_rows,
       coalesce(comp.code_count, 0) AS code_count,
       coalesce(typed.type_orders, 0) AS type_orders,
       coalesce(comp.company_rows, 0) = 1 AS single_company
FROM ids i
LEFT JOIN comp ON comp.company_id = i.company_id
LEFT JOIN typed ON typed.company_id = i.company_id
