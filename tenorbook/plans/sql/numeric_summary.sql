WITH sums AS (
    SELECT 'payments' AS table_name, 2 AS position, 'payment_id' AS name, sum(payment_id)::DECIMAL(34, 2) AS total,
           count(payment_id) AS n
    FROM payments
    UNION ALL SELECT 'payments', 4, 'amount_paid', sum(amount_paid), count(amount_paid) FROM payments
    UNION ALL SELECT 'raw_agreements', 2, 'monthly_payment', sum(monthly_payment), count(monthly_payment)
    FROM raw_agreements
),
${means}
SELECT table_name, position, name || '_mean' AS metric, mean::DECIMAL(38, 2) AS value FROM means
UNION ALL SELECT table_name, position + 1, name || '_sum', coalesce(total, 0) FROM means
UNION ALL SELECT 'payments', 1, 'total_rows', count(*) FROM payments
UNION ALL SELECT 'raw_agreements', 1, 'total_rows', count(*) FROM raw_agreements
UNION ALL SELECT 'customers', 1, 'total_rows', count(*) FROM customers
