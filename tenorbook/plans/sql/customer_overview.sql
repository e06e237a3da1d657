WITH ${balances},
active AS (
    SELECT customer_id, sum(monthly_payment) AS exposure, count(monthly_payment) AS counted,
           sum(monthly_payment * 12 * CASE asset_type WHEN 'CAR' THEN 0.95 WHEN 'FLEET' THEN 0.90 ELSE 1 END)
               FILTER (upper(currency) = 'EUR') AS yearly
    FROM agreements WHERE lower(status) = 'active' GROUP BY 1
),
paid AS (
    SELECT customer_id, count(*) AS made, count(*) FILTER (is_late) AS late, max(payment_date) AS last_payment_date
    FROM payments JOIN agreements USING (agreement_id) GROUP BY 1
)
SELECT customer_id, country, segment, coalesce(exposure, 0)::DECIMAL(22, 2) AS total_exposure,
       coalesce(counted, 0) AS agreement_count, coalesce(yearly, 0)::DECIMAL(28, 4) AS annual_cost,
       coalesce(made, 0) AS payment_count, coalesce(late, 0) AS late_count, last_payment_date,
       counted IS NOT NULL AND (last_payment_date >= DATE '2025-10-02') IS NOT TRUE AS is_dormant,
       (SELECT coalesce(sum(balance), 0) FROM balances WHERE id = customer_id) AS balance
FROM customers LEFT JOIN active USING (customer_id) LEFT JOIN paid USING (customer_id)
