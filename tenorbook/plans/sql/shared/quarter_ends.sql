-- The ledger in three views: at the last quarter's opening as known then and as known now, and at its close.
versions AS (
    SELECT *, unnest(['reported', 'opening', 'closing']) AS view FROM (
        SELECT * REPLACE (start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date) FROM agreements
        UNION ALL BY NAME FROM agreement_changes
    )
),
views AS (
    SELECT * REPLACE (upper(currency) AS currency, lower(status) AS status),
           if(lower(status) = 'active', monthly_payment, NULL) AS exposure
    FROM versions
    WHERE change_id IS NULL
       OR changed_at < if(view = 'closing', DATE '2026-01-01', DATE '2025-10-01')
          AND (view <> 'reported' OR received_at < DATE '2025-10-01')
    QUALIFY row_number() OVER (PARTITION BY view, agreement_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND is_deleted IS NOT TRUE
)
