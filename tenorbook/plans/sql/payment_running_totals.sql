SELECT payment_id, agreement_id, payment_date, row_number() OVER history AS payment_no,
       (sum(coalesce(amount_paid, 0)) OVER history)::DECIMAL(22, 2) AS paid_to_date,
       count(*) FILTER (is_late) OVER history AS late_to_date,
       (payment_date - lag(payment_date) OVER history)::INT AS days_since_previous
FROM payments WHERE agreement_id IS NOT NULL AND payment_date IS NOT NULL
WINDOW history AS (PARTITION BY agreement_id ORDER BY payment_date, payment_id)
