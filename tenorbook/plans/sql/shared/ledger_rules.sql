-- The different rows of the cleaned export, each with the first ledger rule it breaks.
source AS (FROM raw_agreements),
${cleaned},
candidates AS (
    SELECT *, CASE
        WHEN agreement_id IS NULL THEN 'missing_id'
        WHEN greatest(length(agreement_id), length(customer_id), length(asset_type), length(status)) > 20
             OR length(currency) > 3 THEN 'too_long'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
        END AS reason
    FROM (
        SELECT DISTINCT agreement_id, nullif(customer_id, 'UNKNOWN') AS customer_id, asset_type,
               start_date::DATE AS start_date, end_date::DATE AS end_date, monthly_payment, currency, status
        FROM cleaned
    )
),
checked AS (
    SELECT * REPLACE (
        coalesce(reason, if(count(*) OVER (PARTITION BY agreement_id, reason) > 1, 'conflicting_id', NULL)) AS reason)
    FROM candidates
)
