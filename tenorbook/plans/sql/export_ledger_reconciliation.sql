WITH source AS (FROM raw_agreements WHERE agreement_id IS NOT NULL),
${cleaned},
compared AS (
    SELECT agreement_id, count(e.agreement_id) AS export_rows, count(a.agreement_id) AS ledger_rows, concat_ws(',',
        if(bool_or(e.customer_id IS DISTINCT FROM coalesce(a.customer_id, 'UNKNOWN')), 'customer_id', NULL),
        if(bool_or(e.asset_type IS DISTINCT FROM a.asset_type), 'asset_type', NULL),
        if(bool_or(e.start_date::DATE IS DISTINCT FROM a.start_date), 'start_date', NULL),
        if(bool_or(e.end_date::DATE IS DISTINCT FROM a.end_date), 'end_date', NULL),
        if(bool_or(e.monthly_payment IS DISTINCT FROM a.monthly_payment), 'monthly_payment', NULL),
        if(bool_or(e.currency IS DISTINCT FROM upper(a.currency)), 'currency', NULL),
        if(bool_or(e.status IS DISTINCT FROM lower(a.status)), 'status', NULL)) AS differences
    FROM cleaned e FULL JOIN agreements a USING (agreement_id) GROUP BY 1
)
SELECT agreement_id,
       CASE WHEN export_rows = 0 THEN 'ledger_only' WHEN ledger_rows = 0 THEN 'export_only'
            WHEN differences = '' THEN 'match' ELSE 'differs' END AS outcome,
       export_rows, if(outcome = 'differs', differences, '') AS differing_columns
FROM compared
