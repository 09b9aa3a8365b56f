-- The report of every run date of September 2026, each tagged with its date.
WITH runs AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(DATE '2026-09-01', DATE '2026-09-30', INTERVAL 1 DAY) t(d)
)
SELECT concat_ws('_', c.company_code, o.reference_no) AS order_label,
       CAST(o.created_at AS DATE) AS created_date,
       c.company_code,
       o.order_id,
       o.reference_no,
       o.status_id,
       CAST(o.status_at AS DATE) AS status_date,
       r.run_date
FROM order_facts o
JOIN companies c ON c.company_id = o.company_id
JOIN runs r
  ON o.status_at >= CAST(r.run_date - 14 AS TIMESTAMP)
 AND o.status_at < CAST(r.run_date + 1 AS TIMESTAMP)
WHERE o.operation_type = 1
  AND o.company_id IN (45, 46, 47, 48, 212)
