-- How many orders of each type ran through each sequence of statuses, and how long it took.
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
), paths AS (
    SELECT order_id, string_agg(coalesce(CAST(status_id AS VARCHAR), '?'), '>' ORDER BY valid_from) AS path,
           (epoch_us(max(valid_from)) - epoch_us(min(valid_from))) / 3600000000 AS hours
    FROM periods GROUP BY order_id
), types AS (
    SELECT DISTINCT order_id, operation_type FROM order_facts WHERE order_id IS NOT NULL AND operation_type IS NOT NULL
)
SELECT operation_type, path, count(*) AS orders, avg(hours) AS mean_hours
FROM paths JOIN types USING (order_id)
GROUP BY operation_type, path
