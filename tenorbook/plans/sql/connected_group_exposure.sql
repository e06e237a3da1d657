WITH RECURSIVE ${own_exposure},
ties AS (
    SELECT customer_id AS one, linked_customer_id AS other FROM links WHERE link_type IN ('OWNER', 'GUARANTOR')
    UNION ALL SELECT linked_customer_id, customer_id FROM links WHERE link_type IN ('OWNER', 'GUARANTOR')
),
reached AS (
    SELECT customer_id, customer_id AS origin FROM customers
    UNION SELECT other, origin FROM reached JOIN ties ON one = customer_id WHERE other > origin
),
members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY 1)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, own_exposure,
       (sum(own_exposure) OVER (PARTITION BY group_id))::DECIMAL(22, 2) AS group_exposure
FROM members JOIN own USING (customer_id)
