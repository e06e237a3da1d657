WITH payment_days AS (
    SELECT DISTINCT customer_id, payment_date AS last_payment_date FROM payments JOIN agreements USING (agreement_id)
    WHERE customer_id IS NOT NULL AND payment_date <= DATE '2025-12-31'
),
gaps AS (
    SELECT *, lead(last_payment_date) OVER (PARTITION BY customer_id ORDER BY last_payment_date) AS resumed_on,
           (coalesce(resumed_on, DATE '2025-12-31') - last_payment_date)::INT AS gap_days
    FROM payment_days
)
SELECT *, (
    SELECT count(*) FROM agreements a
    WHERE a.customer_id = gaps.customer_id
      AND start_date <= last_payment_date + 91 AND last_payment_date + 91 < end_date
) AS running_agreements
FROM gaps WHERE gap_days > 90
