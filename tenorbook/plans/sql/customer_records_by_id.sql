WITH ${balances}
SELECT customer_id AS id, coalesce((
    SELECT list({id: id, name: name, balance: balance} ORDER BY name NULLS FIRST, balance)
    FROM balances WHERE id = customer_id), []) AS records
FROM customers
