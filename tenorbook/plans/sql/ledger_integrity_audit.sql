SELECT if(customer_id IS NULL, 'no_customer', 'unknown_customer') AS rule, agreement_id, NULL::BIGINT AS payment_id,
       monthly_payment AS amount
FROM agreements ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT if(agreement_id IS NULL, 'no_agreement', 'unknown_agreement'), agreement_id, payment_id, amount_paid
FROM payments ANTI JOIN agreements USING (agreement_id)
UNION ALL
SELECT 'before_start', agreement_id, payment_id, amount_paid
FROM payments JOIN agreements USING (agreement_id) WHERE payment_date < start_date
UNION ALL
SELECT 'after_end', agreement_id, payment_id, amount_paid
FROM payments JOIN agreements USING (agreement_id) WHERE payment_date > end_date
