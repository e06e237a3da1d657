WITH ${instalments}
SELECT agreement_id, instalment_no, due_date, monthly_payment AS amount_due,
       (sum(monthly_payment) OVER (PARTITION BY agreement_id ORDER BY instalment_no DESC) - monthly_payment)
           ::DECIMAL(22, 2) AS amount_after
FROM instalments
