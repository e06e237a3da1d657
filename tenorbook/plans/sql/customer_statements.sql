WITH paid AS (
    FROM payments JOIN agreements USING (agreement_id) JOIN customers USING (customer_id)
    WHERE year(payment_date) = 2025
),
monthly AS (
    SELECT customer_id, strftime(payment_date, '%Y-%m') AS paid_month, upper(currency) AS code, count(*) AS n,
           coalesce(sum(amount_paid), 0) AS amount
    FROM paid GROUP BY ALL
)
SELECT DISTINCT customer_id, 1 AS line_no, 'Statement 2025 ' || customer_id AS line FROM paid
UNION ALL
SELECT customer_id, 2, 'payments: ' || count(*) || ' late: ' || count(*) FILTER (is_late) FROM paid GROUP BY 1
UNION ALL
SELECT customer_id, 2 + row_number() OVER (PARTITION BY customer_id ORDER BY paid_month, code NULLS FIRST)::INT,
       concat_ws(' ', paid_month, coalesce(code, 'None'), n, amount)
FROM monthly
