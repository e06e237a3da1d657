WITH governed AS (
    SELECT payment_id, p.agreement_id, amount_paid, c.* EXCLUDE (agreement_id)
    FROM payment_feed p LEFT JOIN agreement_changes c ON c.agreement_id = p.agreement_id AND changed_at <= paid_at
    WHERE p.agreement_id IS NOT NULL AND paid_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC, change_id DESC) = 1
),
terms AS (
    SELECT payment_id, agreement_id,
           CASE WHEN is_deleted THEN 'deleted' WHEN NOT is_deleted THEN 'change'
                WHEN a.agreement_id IS NOT NULL THEN 'ledger' ELSE 'unknown' END AS terms_source,
           change_id,
           CASE terms_source WHEN 'change' THEN g.monthly_payment WHEN 'ledger' THEN a.monthly_payment END AS agreed,
           lower(CASE terms_source WHEN 'change' THEN g.status WHEN 'ledger' THEN a.status END) AS status,
           agreed - amount_paid AS shortfall
    FROM governed g LEFT JOIN agreements a USING (agreement_id)
)
SELECT * RENAME (agreed AS monthly_payment) FROM terms
