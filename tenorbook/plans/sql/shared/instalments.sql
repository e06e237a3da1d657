-- Every instalment of every agreement.
instalments AS (
    SELECT * FROM (
        SELECT a.*, k::INT AS instalment_no, (start_date + to_months(k::INT))::DATE AS due_date
        FROM agreements a, unnest(range(1, datediff('month', start_date, end_date) + 1)) AS numbers (k)
        WHERE monthly_payment > 0
    ) WHERE due_date <= end_date
)
