WITH versions AS (
    SELECT agreement_id, customer_id, monthly_payment, status, is_deleted, changed_at, change_id,
           date_trunc('month', received_at)::DATE AS known_from
    FROM agreement_changes
    UNION ALL
    SELECT agreement_id, customer_id, monthly_payment, status, false, NULL, NULL, '-infinity'::DATE FROM agreements
),
batches AS (
    SELECT batch_month, lead(batch_month) OVER (ORDER BY batch_month) AS next_month
    FROM (SELECT DISTINCT known_from AS batch_month FROM versions)
),
recomputed AS (
    SELECT batch_month, next_month, coalesce(customer_id, 'UNKNOWN') AS customer_id,
           sum(monthly_payment) AS exposure, count(monthly_payment) AS counted
    FROM (
        FROM batches JOIN versions ON known_from <= batch_month
        QUALIFY row_number() OVER (
            PARTITION BY batch_month, agreement_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    ) WHERE NOT is_deleted AND lower(status) = 'active' GROUP BY 1, 2, 3
),
earlier AS (
    SELECT next_month AS batch_month, customer_id, exposure, counted FROM recomputed WHERE next_month IS NOT NULL
)
SELECT batch_month, customer_id, coalesce(later.exposure, 0)::DECIMAL(22, 2) AS total_exposure,
       coalesce(later.counted, 0) AS agreement_count,
       (total_exposure - coalesce(earlier.exposure, 0))::DECIMAL(22, 2) AS exposure_change
FROM recomputed later FULL JOIN earlier USING (batch_month, customer_id)
WHERE isfinite(batch_month) AND (exposure_change <> 0 OR agreement_count <> coalesce(earlier.counted, 0))
