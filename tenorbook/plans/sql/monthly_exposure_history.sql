WITH months AS (
    SELECT *, last_day(unnest(range(date_trunc('month', start_date), DATE '2026-01-01', INTERVAL 1 MONTH))) AS month_end
    FROM agreements
)
SELECT month_end, asset_type, upper(currency) AS currency, count(*) AS agreement_count,
       count(*) FILTER (last_day(start_date) = month_end) AS new_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(monthly_payment), 0)::DECIMAL(22, 2) AS total_exposure
FROM months WHERE month_end < end_date GROUP BY 1, 2, 3
