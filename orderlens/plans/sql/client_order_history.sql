-- Every order of company 212 joined to its company rows.
SELECT concat_ws('_', c.company_code, o.reference_no) AS order_label,
       CAST(o.created_at AS DATE) AS created_date,
       c.company_code,
       o.order_id,
       o.reference_no,
       o.status_id,
       CAST(o.status_at AS DATE) AS status_date
FROM order_facts o
JOIN companies c ON c.company_id = o.company_id
WHERE o.company_id = 212
