WITH ages AS (
    SELECT date_trunc('month', start_date)::DATE AS start_month,
           (SELECT min(payment_date) FROM payments p WHERE p.agreement_id = a.agreement_id AND is_late) AS first_late,
           unnest(range(datediff('month', start_date, DATE '2026-01-01')))::INT AS age_months
    FROM agreements a
)
SELECT start_month, age_months, count(*) AS agreement_count,
       count(*) FILTER (first_late <= last_day(start_month + to_months(age_months))) AS ever_late_count,
       ever_late_count / agreement_count AS ever_late_share
FROM ages GROUP BY 1, 2
