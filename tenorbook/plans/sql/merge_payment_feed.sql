WITH fed AS (
    SELECT DISTINCT payment_id, agreement_id, paid_at::DATE AS payment_date, amount_paid, is_late FROM payment_feed
),
merged AS (
    SELECT *, false AS inserted, payment_id IN (SELECT payment_id FROM (FROM fed EXCEPT FROM payments)) AS in_conflict
    FROM payments
    UNION ALL SELECT *, true, false FROM fed ANTI JOIN payments USING (payment_id)
)
SELECT date_trunc('month', payment_date)::DATE AS payment_month, count(*) AS payment_count,
       count(*) FILTER (inserted) AS inserted_count, count(*) FILTER (in_conflict) AS conflict_count,
       coalesce(sum(amount_paid), 0)::DECIMAL(22, 2) AS amount_paid
FROM merged GROUP BY 1
