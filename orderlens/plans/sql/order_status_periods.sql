-- Periods of every order's status, from the log of changes up to the end of 2026.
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
)
SELECT * FROM periods
