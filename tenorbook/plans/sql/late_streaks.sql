WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY agreement_id ORDER BY payment_date, payment_id) AS payment_no,
           payment_no - row_number() OVER (PARTITION BY agreement_id, is_late ORDER BY payment_date, payment_id) AS run,
           count(*) OVER (PARTITION BY agreement_id) AS last_no
    FROM payments WHERE agreement_id IS NOT NULL AND payment_date IS NOT NULL
)
SELECT arg_min(payment_id, payment_no) AS first_payment_id, agreement_id, min(payment_date) AS first_date,
       max(payment_date) AS last_date, count(*) AS payment_count,
       coalesce(sum(amount_paid), 0)::DECIMAL(22, 2) AS amount_paid, bool_or(payment_no = last_no) AS is_ongoing
FROM numbered WHERE is_late GROUP BY agreement_id, run HAVING payment_count >= 3
