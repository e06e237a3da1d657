WITH scored AS (FROM raw_agreements),
${scores},
per_type AS (
    SELECT asset_type, count(*) AS row_count, coalesce(sum(monthly_payment), 0)::DECIMAL(22, 2) AS amount
    FROM raw_agreements GROUP BY 1
)
SELECT 'processed' AS output, * FROM per_type
UNION ALL SELECT 'export', * FROM per_type WHERE asset_type <> ''
UNION ALL SELECT 'scores', NULL, count(*), coalesce(sum(total_exposure), 0)::DECIMAL(22, 2) FROM scores
UNION ALL SELECT 'summary', NULL, count(*), NULL FROM raw_agreements
