WITH sums AS (
    SELECT count(*) AS total_rows, coalesce(sum(monthly_payment), 0) AS total, count(monthly_payment) AS n
    FROM agreements
),
${means}
SELECT unnest(['html', 'text', 'csv']) AS format, total_rows AS data_rows, total_rows,
       mean::DECIMAL(22, 2) AS monthly_payment_mean, total::DECIMAL(22, 2) AS monthly_payment_sum
FROM means
