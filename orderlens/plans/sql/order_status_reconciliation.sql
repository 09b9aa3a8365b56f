-- Orders whose latest status in the order table and in the log disagree.
WITH ordered AS (
    SELECT order_id, status_at, list(DISTINCT coalesce(status_id, -1)) AS statuses FROM order_facts WHERE order_id IS NOT NULL GROUP BY order_id, status_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC NULLS LAST) = 1
), logged AS (
    SELECT order_id, status_at, list(DISTINCT coalesce(status_id, -1)) AS statuses FROM order_status_history WHERE order_id IS NOT NULL GROUP BY order_id, status_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC NULLS LAST) = 1
), compared AS (
    SELECT coalesce(o.order_id, l.order_id) AS order_id,
           CASE WHEN l.order_id IS NULL THEN 'not_in_log' WHEN o.order_id IS NULL THEN 'not_in_orders'
                WHEN coalesce(l.status_at, TIMESTAMP '0001-01-01') > coalesce(o.status_at, TIMESTAMP '0001-01-01') THEN 'log_newer'
                WHEN coalesce(l.status_at, TIMESTAMP '0001-01-01') < coalesce(o.status_at, TIMESTAMP '0001-01-01') THEN 'log_older'
                WHEN NOT list_has_any(o.statuses, l.statuses) THEN 'status_differs' END AS issue,
           o.status_at AS table_status_at, l.status_at AS log_status_at
    FROM ordered o FULL JOIN logged l ON o.order_id = l.order_id
)
SELECT * FROM compared WHERE issue IS NOT NULL
