WITH ${balances},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY id ORDER BY name NULLS FIRST, balance) - 1) // 1000 + 1 AS page_no
    FROM balances WHERE id IS NOT NULL
)
SELECT id, page_no, list({id: id, name: name, balance: balance} ORDER BY name NULLS FIRST, balance) AS records
FROM paged GROUP BY 1, 2
