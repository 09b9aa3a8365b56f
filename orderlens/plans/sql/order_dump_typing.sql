-- The text export with its time text typed; invalid text becomes NULL.
SELECT order_id, company_id, operation_type, reference_no, status_id,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             AND NOT starts_with(created_at, '0000-')
            THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
       CASE WHEN regexp_full_match(status_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             AND NOT starts_with(status_at, '0000-')
            THEN TRY_CAST(status_at AS TIMESTAMP) END AS status_at
FROM order_dump
