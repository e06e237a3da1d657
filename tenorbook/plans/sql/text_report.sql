WITH sums AS (
    SELECT count(*) AS total_rows, coalesce(sum(monthly_payment), 0) AS total, count(monthly_payment) AS n
    FROM agreements
),
${means},
cells (line_no, a, b, c, d, e) AS (
    SELECT 7, 'agreement_id', 'customer_id', 'asset_type', 'monthly_payment', 'status'
    UNION ALL
    SELECT 7 + row_number() OVER (ORDER BY agreement_id), agreement_id, coalesce(customer_id, 'None'),
           coalesce(asset_type, 'None'), coalesce(monthly_payment::VARCHAR, 'NaN'), coalesce(status, 'None')
    FROM agreements
)
SELECT unnest(range(1, 7)) AS line_no, unnest([
    '=== Report Summary ===', '  total_rows: ' || total_rows,
    '  monthly_payment_mean: ' || coalesce(mean::VARCHAR, 'NaN'),
    '  monthly_payment_sum: ' || total, '', '=== Data ===']) AS line
FROM means
UNION ALL
SELECT line_no, concat_ws(' ', lpad(a, max(length(a)::INT) OVER (), ' '), lpad(b, max(length(b)::INT) OVER (), ' '),
                          lpad(c, max(length(c)::INT) OVER (), ' '), lpad(d, max(length(d)::INT) OVER (), ' '),
                          lpad(e, max(length(e)::INT) OVER (), ' '))
FROM cells
