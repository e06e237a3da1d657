-- The risk scores of the agreements in "scored".
scores AS (
    SELECT coalesce(customer_id, 'UNKNOWN') AS customer_id,
           coalesce(sum(monthly_payment) FILTER (lower(status) = 'active'), 0)::DECIMAL(22, 2) AS total_exposure,
           count(monthly_payment) FILTER (lower(status) = 'active') AS agreement_count,
           coalesce(total_exposure::DOUBLE / nullif(agreement_count, 0), 0) AS avg_exposure
    FROM scored GROUP BY 1
)
