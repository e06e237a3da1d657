WITH ${instalments},
billable AS (
    SELECT agreement_id, upper(currency) AS currency FROM agreements SEMI JOIN instalments USING (agreement_id)),
entries AS (
    SELECT agreement_id, last_day(due_date) AS booked, monthly_payment AS debit, 0 AS credit FROM instalments
    UNION ALL
    SELECT agreement_id, last_day(payment_date), 0, amount_paid FROM payments),
month_ends AS (SELECT last_day(DATE '2022-01-01' + to_months(n::INT)) AS month_end FROM range(48) months(n)),
accounts AS (
    SELECT month_end, currency, agreement_id,
           coalesce(sum(debit - credit) FILTER (booked < month_end), 0) AS opening,
           coalesce(sum(debit) FILTER (booked = month_end), 0) AS debits,
           coalesce(sum(credit) FILTER (booked = month_end), 0) AS credits,
           coalesce(sum(debit - credit) FILTER (booked <= month_end), 0) AS closing
    FROM billable JOIN entries USING (agreement_id), month_ends
    GROUP BY ALL)
SELECT month_end, currency, sum(opening)::DECIMAL(28, 2) AS opening_balance, sum(debits)::DECIMAL(28, 2) AS billed,
       sum(credits)::DECIMAL(28, 2) AS collected, sum(closing)::DECIMAL(28, 2) AS closing_balance,
       sum(greatest(closing, 0))::DECIMAL(28, 2) AS arrears, count(*) FILTER (closing > 0) AS arrears_count,
       sum(greatest(-closing, 0))::DECIMAL(28, 2) AS prepaid
FROM accounts GROUP BY month_end, currency
