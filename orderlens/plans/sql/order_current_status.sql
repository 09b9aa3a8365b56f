-- Latest row per order: greatest status time, a NULL time ranking last.
SELECT * FROM order_facts
WHERE order_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY status_at DESC NULLS LAST, company_id DESC NULLS LAST,
        operation_type DESC NULLS LAST, reference_no DESC NULLS LAST, status_id DESC NULLS LAST,
        created_at DESC NULLS LAST) = 1
