WITH priced AS (
    SELECT asset_type, status = 'active' AND currency = 'EUR' AS before_cleaning,
           lower(status) = 'active' AND upper(currency) = 'EUR' AS after_cleaning,
           monthly_payment * 12 * CASE asset_type WHEN 'CAR' THEN 0.95 WHEN 'FLEET' THEN 0.90 ELSE 1 END AS yearly
    FROM raw_agreements
)
SELECT asset_type, count(*) AS record_count,
       count(*) FILTER (before_cleaning) AS eligible_before, count(*) FILTER (after_cleaning) AS eligible_after,
       coalesce(sum(yearly) FILTER (before_cleaning), 0)::DECIMAL(28, 4) AS cost_before,
       coalesce(sum(yearly) FILTER (after_cleaning), 0)::DECIMAL(28, 4) AS cost_after,
       count(*) FILTER (after_cleaning AND yearly IS NULL) AS unpriced_after
FROM priced GROUP BY 1
