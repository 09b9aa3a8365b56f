-- Rows per time column of the text export and kind of time text.
WITH kinds AS (
    SELECT 'created_at' AS column_name, CASE WHEN created_at IS NULL THEN 'null'
                 WHEN created_at = '' THEN 'empty'
                 WHEN regexp_full_match(created_at, '0000-00-00 00:00:00(\.[0-9]{1,6})?') THEN 'zero_date'
                 WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                      AND NOT starts_with(created_at, '0000-') AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL THEN 'valid'
                 WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN 'impossible'
                 ELSE 'other' END AS kind FROM order_dump
    UNION ALL
    SELECT 'status_at' AS column_name, CASE WHEN status_at IS NULL THEN 'null'
                 WHEN status_at = '' THEN 'empty'
                 WHEN regexp_full_match(status_at, '0000-00-00 00:00:00(\.[0-9]{1,6})?') THEN 'zero_date'
                 WHEN regexp_full_match(status_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                      AND NOT starts_with(status_at, '0000-') AND TRY_CAST(status_at AS TIMESTAMP) IS NOT NULL THEN 'valid'
                 WHEN regexp_full_match(status_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN 'impossible'
                 ELSE 'other' END AS kind FROM order_dump
)
SELECT column_name, kind, COUNT(*) AS rows FROM kinds GROUP BY 1, 2
