WITH ${instalments},
paid AS (SELECT agreement_id, sum(amount_paid) AS paid FROM payments WHERE payment_date <= DATE '2025-12-31' GROUP BY 1)
SELECT agreement_id, sum(monthly_payment)::DECIMAL(22, 2) AS amount_due,
       coalesce(min(paid), 0)::DECIMAL(22, 2) AS amount_paid,
       greatest(amount_due - amount_paid, 0)::DECIMAL(22, 2) AS arrears,
       coalesce(DATE '2025-12-31' - min(due_date) FILTER (instalment_no * monthly_payment > coalesce(paid, 0)), 0)::INT
           AS days_past_due,
       CASE WHEN days_past_due = 0 THEN 'current' WHEN days_past_due <= 30 THEN '1-30'
            WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE 'over_90' END AS age_band
FROM instalments LEFT JOIN paid USING (agreement_id)
WHERE lower(status) = 'active' AND due_date <= DATE '2025-12-31' GROUP BY 1
