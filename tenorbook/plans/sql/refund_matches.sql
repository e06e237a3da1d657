WITH stacked AS (
    SELECT *, abs(amount_paid) AS amount, amount_paid < 0 AS is_refund,
           is_refund::INT + sum(sign(amount_paid)) OVER (
               PARTITION BY agreement_id, amount ORDER BY payment_date, is_refund, payment_id) AS height
    FROM payments WHERE agreement_id IS NOT NULL AND payment_date IS NOT NULL AND amount_paid <> 0
)
SELECT payment_id AS refund_id, agreement_id, payment_date AS refund_date, amount,
       lag(payment_id) OVER alike AS refunded_payment_id,
       (payment_date - lag(payment_date) OVER alike)::INT AS days_after_payment
FROM stacked WINDOW alike AS (PARTITION BY agreement_id, amount, height ORDER BY payment_date, is_refund, payment_id)
QUALIFY is_refund
UNION ALL
SELECT payment_id, agreement_id, payment_date, -amount_paid, NULL, NULL
FROM payments WHERE amount_paid < 0 AND (agreement_id IS NULL OR payment_date IS NULL)
