-- Ended and open status periods per company, and the mean hours of ended ones.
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
)
SELECT company_id, status_id, count(valid_to) AS ended_periods, count(*) - count(valid_to) AS open_periods,
       avg(epoch_us(valid_to) - epoch_us(valid_from)) / 3600000000 AS mean_hours
FROM periods JOIN owners USING (order_id)
WHERE status_id IS NOT NULL
GROUP BY company_id, status_id
