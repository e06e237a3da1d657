WITH scored AS (FROM raw_agreements),
${scores},
legacy AS (
    SELECT coalesce(customer_id, 'UNKNOWN') AS customer_id,
           coalesce(sum(monthly_payment) FILTER (status = 'active'), 0)::DECIMAL(22, 2) AS legacy_total,
           count(*) FILTER (status = 'active') AS legacy_count,
           coalesce(legacy_total::DOUBLE / nullif(legacy_count, 0), 0) AS legacy_avg
    FROM raw_agreements GROUP BY 1
)
SELECT * FROM legacy JOIN scores USING (customer_id)
WHERE legacy_total <> total_exposure OR legacy_count <> agreement_count
