WITH ${instalments},
paid AS (
    SELECT *, sum(amount_paid) OVER (PARTITION BY agreement_id ORDER BY payment_date, payment_id) AS paid_after
    FROM payments SEMI JOIN instalments USING (agreement_id) WHERE payment_date IS NOT NULL AND amount_paid > 0
),
shares AS (
    SELECT payment_id, instalment_no, agreement_id,
           least(paid_after, instalment_no * monthly_payment)
               - greatest(paid_after - amount_paid, (instalment_no - 1) * monthly_payment) AS allocated,
           (payment_date - due_date)::INT AS days_after_due
    FROM paid JOIN instalments USING (agreement_id) WHERE allocated > 0
),
surplus AS (
    SELECT payment_id, 0, paid.agreement_id, amount_paid - coalesce(sum(allocated), 0) AS left_over, NULL
    FROM paid LEFT JOIN shares USING (payment_id)
    GROUP BY payment_id, paid.agreement_id, amount_paid HAVING left_over > 0
)
SELECT * REPLACE (allocated::DECIMAL(12, 2) AS allocated) FROM (FROM shares UNION ALL FROM surplus)
