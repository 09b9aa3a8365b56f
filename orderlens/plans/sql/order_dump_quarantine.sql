-- Export rows with a time text that does not type, with the first failing
-- column and its kind.
WITH kinds AS (
    SELECT *, CASE WHEN created_at IS NULL THEN 'null'
                 WHEN created_at = '' THEN 'empty'
                 WHEN created_at = '0000-00-00 00:00:00' THEN 'zero_date'
                 WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                      AND NOT starts_with(created_at, '0000-') AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL THEN 'valid'
                 WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN 'impossible'
                 ELSE 'other' END AS created_kind, CASE WHEN status_at IS NULL THEN 'null'
                 WHEN status_at = '' THEN 'empty'
                 WHEN status_at = '0000-00-00 00:00:00' THEN 'zero_date'
                 WHEN regexp_full_match(status_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                      AND NOT starts_with(status_at, '0000-') AND TRY_CAST(status_at AS TIMESTAMP) IS NOT NULL THEN 'valid'
                 WHEN regexp_full_match(status_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN 'impossible'
                 ELSE 'other' END AS status_kind
    FROM order_dump
)
SELECT order_id, company_id, operation_type, reference_no, status_id, created_at, status_at,
       CASE WHEN created_kind <> 'valid' THEN 'created_at:' || created_kind
            ELSE 'status_at:' || status_kind END AS reason
FROM kinds
WHERE created_kind <> 'valid' OR status_kind <> 'valid'
