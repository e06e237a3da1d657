WITH fed AS (
    SELECT DISTINCT *, received_at > paid_at + INTERVAL 72 HOUR AS delayed FROM payment_feed WHERE paid_at IS NOT NULL
)
SELECT paid_at::DATE AS paid_day, upper(currency) AS currency,
       count(*) FILTER (NOT delayed) AS timely_count,
       coalesce(sum(amount_paid) FILTER (NOT delayed), 0)::DECIMAL(22, 2) AS timely_amount,
       count(*) FILTER (delayed) AS delayed_count,
       coalesce(sum(amount_paid) FILTER (delayed), 0)::DECIMAL(22, 2) AS delayed_amount
FROM fed LEFT JOIN agreements USING (agreement_id) GROUP BY 1, 2
