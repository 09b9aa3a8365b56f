-- Order rows of operation type 1.
SELECT * FROM order_facts WHERE operation_type = 1
