SELECT customer_id, segment, max(payment_date) AS last_payment_date
FROM customers JOIN agreements USING (customer_id) LEFT JOIN payments USING (agreement_id)
GROUP BY ALL HAVING bool_or(status = 'active') AND (DATE '2025-12-31' - last_payment_date <= 90) IS NOT TRUE
