WITH source AS (FROM raw_agreements),
${cleaned}
SELECT ['both', 'asset_type', 'currency', 'total'][grouping(asset_type, currency) + 1] AS grouped_by,
       asset_type, currency, count(*) AS record_count,
       count(*) FILTER (has_date_error) AS date_errors,
       count(*) FILTER (has_date_logic_error) AS date_logic_errors,
       count(*) FILTER (has_payment_error) AS payment_errors,
       count(*) FILTER (has_date_error OR has_date_logic_error OR has_payment_error) AS flagged_count,
       flagged_count / record_count AS flagged_rate
FROM cleaned GROUP BY CUBE (asset_type, currency) HAVING record_count > 0
