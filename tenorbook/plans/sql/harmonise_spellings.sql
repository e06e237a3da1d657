WITH codes AS (
    SELECT name, upper(trim(spelling, ' ')) AS folded, spelling
    FROM (UNPIVOT raw_agreements ON asset_type, currency, status INTO NAME name VALUE spelling)
    GROUP BY name, spelling QUALIFY row_number() OVER (PARTITION BY name, folded ORDER BY count(*) DESC, spelling) = 1
),
usual AS (
    SELECT *,
           coalesce((SELECT if(count(*) = 1, min(c.customer_id), NULL) FROM customers c
                     WHERE upper(trim(c.customer_id, ' ')) = upper(trim(r.customer_id, ' '))), customer_id) AS customer,
           (SELECT spelling FROM codes WHERE name = 'asset_type' AND folded = upper(trim(asset_type, ' '))) AS asset,
           (SELECT spelling FROM codes WHERE name = 'currency' AND folded = upper(trim(currency, ' '))) AS code,
           (SELECT spelling FROM codes WHERE name = 'status' AND folded = upper(trim(status, ' '))) AS state
    FROM raw_agreements r
)
SELECT agreement_id, customer AS customer_id, asset AS asset_type, start_date, end_date, monthly_payment,
       code AS currency, state AS status,
       concat_ws(',', if(customer <> u.customer_id, 'customer_id', NULL), if(asset <> u.asset_type, 'asset_type', NULL),
                 if(code <> u.currency, 'currency', NULL), if(state <> u.status, 'status', NULL)) AS respelled_columns
FROM usual u
