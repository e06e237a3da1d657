WITH ${balances}
SELECT 'balances' AS extract_name, id, name, balance FROM balances
UNION ALL
SELECT 'lookup', id, name, balance FROM balances WHERE id = 'CU-000000001'
UNION ALL
SELECT 'by_id', customers.customer_id, name, balance FROM customers LEFT JOIN balances ON id = customers.customer_id
