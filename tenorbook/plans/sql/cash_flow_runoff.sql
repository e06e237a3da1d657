WITH ${instalments},
coming AS (
    SELECT *, instalment_no = max(instalment_no) OVER (PARTITION BY agreement_id) AS is_last
    FROM instalments WHERE lower(status) = 'active' AND due_date > DATE '2025-12-31'
),
monthly AS (
    SELECT date_trunc('month', due_date)::DATE AS due_month, upper(currency) AS currency, count(*) AS instalment_count,
           sum(monthly_payment)::DECIMAL(22, 2) AS amount_due, count(*) FILTER (is_last) AS ending_count
    FROM coming GROUP BY 1, 2
)
SELECT *, (sum(amount_due) OVER (PARTITION BY currency ORDER BY due_month DESC) - amount_due)::DECIMAL(22, 2)
              AS amount_after
FROM monthly
