-- Per company id: order rows, type-1 order rows and the latest status time
-- before 2026-09-16.
WITH ids AS (SELECT DISTINCT company_id FROM companies WHERE company_id IS NOT NULL),
per AS (
    SELECT company_id,
           COUNT(*) AS order_rows,
           COUNT(*) FILTER (WHERE operation_type = 1) AS type1_orders,
           MAX(status_at) FILTER (WHERE status_at < TIMESTAMP '2026-09-16 00:00:00') AS last_status_at
    FROM order_facts GROUP BY company_id
)
SELECT i.company_id,
       coalesce(per.order_rows, 0) AS order_rows,
       coalesce(per.type1_orders, 0) AS type1_orders,
       per.last_status_at
FROM ids i LEFT JOIN per ON per.company_id = i.company_id
