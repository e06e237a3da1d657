WITH RECURSIVE ${own_exposure},
reached (customer_id, hops, source_customer_id) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM customers
    WHERE customer_id IN (SELECT customer_id FROM agreements WHERE lower(status) = 'defaulted')
    UNION ALL
    SELECT linked_customer_id, min(hops) + 1, min(source_customer_id)
    FROM reached JOIN links USING (customer_id)
    WHERE link_type = 'GUARANTOR' AND linked_customer_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY 1
)
SELECT * FROM reached
