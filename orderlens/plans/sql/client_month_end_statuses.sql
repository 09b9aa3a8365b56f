-- Orders per company that held each status when each month ended, to the end of 2026.
WITH changes AS (
    SELECT order_id, status_at, max(status_id) AS status_id FROM order_status_history
    WHERE order_id IS NOT NULL AND status_at < TIMESTAMP '2027-01-01 00:00:00' GROUP BY ALL
), starts AS (
    SELECT * FROM changes
    WINDOW w AS (PARTITION BY order_id ORDER BY status_at)
    QUALIFY row_number() OVER w = 1 OR status_id IS DISTINCT FROM lag(status_id) OVER w
), periods AS (
    SELECT order_id, status_id, status_at AS valid_from,
           lead(status_at) OVER (PARTITION BY order_id ORDER BY status_at) AS valid_to
    FROM starts
), owners AS (
    SELECT DISTINCT order_id, company_id FROM order_facts WHERE order_id IS NOT NULL AND company_id IS NOT NULL
), months AS (
    SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(valid_from)) FROM periods), TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT company_id, last_day(month) AS month_end, status_id, count(*) AS orders
FROM periods JOIN owners USING (order_id)
JOIN months ON valid_from < month + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
WHERE status_id IS NOT NULL
GROUP BY company_id, month, status_id
