SELECT payment_id, agreement_id, payment_date, amount_paid,
       min(payment_id) OVER alike AS original_payment_id, count(*) OVER alike AS group_size
FROM payments WHERE agreement_id IS NOT NULL AND payment_date IS NOT NULL AND amount_paid > 0
WINDOW alike AS (PARTITION BY agreement_id, payment_date, amount_paid)
QUALIFY payment_id <> original_payment_id
