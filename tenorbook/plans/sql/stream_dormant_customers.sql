WITH paid AS (
    SELECT agreement_id, payment_date FROM payments WHERE payment_date < DATE '2025-07-01'
    UNION ALL SELECT agreement_id, paid_at::DATE FROM payment_feed
)
SELECT customer_id, segment, max(payment_date) AS last_payment_date,
       ((SELECT max(received_at)::DATE FROM payment_feed) - max(payment_date))::INT AS days_silent
FROM customers JOIN agreements USING (customer_id) LEFT JOIN paid USING (agreement_id)
GROUP BY 1, 2 HAVING bool_or(lower(status) = 'active') AND (last_payment_date IS NULL OR days_silent > 90)
