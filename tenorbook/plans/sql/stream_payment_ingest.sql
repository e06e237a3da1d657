SELECT DISTINCT payment_id, agreement_id, customer_id, upper(currency) AS currency, paid_at, amount_paid, is_late,
       CASE WHEN a.agreement_id IS NULL THEN 'unknown_agreement' WHEN paid_at IS NULL THEN 'no_time'
            WHEN amount_paid IS NULL THEN 'no_amount' ELSE 'accepted' END AS outcome
FROM payment_feed LEFT JOIN agreements a USING (agreement_id)
