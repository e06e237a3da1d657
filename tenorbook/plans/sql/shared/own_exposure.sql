-- Each customer's active EUR exposure, and the links between known customers.
own AS (
    SELECT c.customer_id, coalesce(sum(monthly_payment), 0)::DECIMAL(22, 2) AS own_exposure
    FROM customers c
    LEFT JOIN agreements a ON a.customer_id = c.customer_id AND lower(status) = 'active' AND upper(currency) = 'EUR'
    GROUP BY 1
),
links AS (
    SELECT * FROM customer_links
    WHERE customer_id IN (SELECT customer_id FROM customers)
      AND linked_customer_id IN (SELECT customer_id FROM customers)
)
