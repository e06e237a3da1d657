WITH positive AS (FROM payments WHERE amount_paid > 0),
medians AS (
    SELECT agreement_id, list(amount_paid ORDER BY amount_paid)[(count(*) + 1) // 2] AS median_amount
    FROM positive GROUP BY 1 HAVING count(*) >= 5
)
SELECT payment_id, agreement_id, amount_paid, median_amount, if(amount_paid > median_amount, 'high', 'low') AS direction
FROM positive JOIN medians USING (agreement_id)
WHERE amount_paid > 10 * median_amount OR 10 * amount_paid < median_amount
