-- Compaction changes no row: the merged layout as it was.
-- Ties on status_at go to the greatest remaining row, column by column.
WITH typed AS (
SELECT order_id, company_id, operation_type, reference_no, status_id,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             AND NOT starts_with(created_at, '0000-')
            THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
       CASE WHEN regexp_full_match(status_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             AND NOT starts_with(status_at, '0000-')
            THEN TRY_CAST(status_at AS TIMESTAMP) END AS status_at
FROM order_dump
), both_sources AS (
    SELECT order_id, company_id, operation_type, reference_no, status_id, created_at, status_at
    FROM order_facts
    UNION ALL
    SELECT * FROM typed
)
SELECT *, CAST(status_at AS DATE) AS status_day FROM both_sources
WHERE order_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY status_at DESC NULLS LAST, company_id DESC NULLS LAST,
        operation_type DESC NULLS LAST, reference_no DESC NULLS LAST, status_id DESC NULLS LAST,
        created_at DESC NULLS LAST) = 1
