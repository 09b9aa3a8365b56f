-- Exact order rows per client and reference number, which the frequent references estimate.
SELECT company_id, reference_no, count(*) AS order_rows, sum(count(*)) OVER (PARTITION BY company_id) AS n
FROM order_facts WHERE company_id IS NOT NULL AND reference_no IS NOT NULL
GROUP BY company_id, reference_no
