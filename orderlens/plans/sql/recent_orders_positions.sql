-- The report with each row's 1-based position in report order.  The client
-- code is compared by the primary level of its ICU root sort key (the bytes
-- before the first level separator), which ignores case and accents.
SELECT concat_ws('_', c.company_code, o.reference_no) AS order_label,
       CAST(o.created_at AS DATE) AS created_date,
       c.company_code,
       o.order_id,
       o.reference_no,
       o.status_id,
       CAST(o.status_at AS DATE) AS status_date,
       ROW_NUMBER() OVER (
           ORDER BY regexp_extract(icu_sort_key(c.company_code, 'und'), '^((?:[0-9A-F]{2})*?)01', 1) ASC NULLS FIRST,
                    o.status_at DESC,
                    o.order_id ASC) AS position
FROM order_facts o
JOIN companies c ON c.company_id = o.company_id
WHERE o.operation_type = 1
  AND o.company_id IN (45, 46, 47, 48, 212)
  AND o.status_at >= TIMESTAMP '2026-09-01 00:00:00'
  AND o.status_at < TIMESTAMP '2026-09-16 00:00:00'
