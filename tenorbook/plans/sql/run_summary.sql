WITH source AS (FROM raw_agreements),
${cleaned},
scored AS (FROM cleaned),
${scores},
sums AS (SELECT customer_id, total_exposure AS total, agreement_count AS n FROM scores),
${means},
cells (line_no, a, b, c, d) AS (
    SELECT 10, 'customer_id', 'total_exposure', 'agreement_count', 'avg_exposure'
    UNION ALL
    SELECT 10 + row_number() OVER (ORDER BY customer_id), customer_id, total::VARCHAR, n::VARCHAR,
           coalesce(mean, 0)::VARCHAR
    FROM means
)
SELECT unnest(range(1, 10)) AS line_no, unnest([
    '=== Pipeline Run Summary ===', 'Total records processed: ' || count(*), '', 'Error flag counts:',
    '  has_date_error: ' || count(*) FILTER (has_date_error),
    '  has_date_logic_error: ' || count(*) FILTER (has_date_logic_error),
    '  has_payment_error: ' || count(*) FILTER (has_payment_error), '', 'Risk-score aggregates:']) AS line
FROM cleaned
UNION ALL
SELECT line_no, concat_ws(' ', lpad(a, max(length(a)::INT) OVER (), ' '), lpad(b, max(length(b)::INT) OVER (), ' '),
                          lpad(c, max(length(c)::INT) OVER (), ' '), lpad(d, max(length(d)::INT) OVER (), ' '))
FROM cells
