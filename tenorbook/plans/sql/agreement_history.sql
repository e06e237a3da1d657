WITH moments AS (
    SELECT *, if(is_deleted, [], [customer_id, monthly_payment::VARCHAR, lower(status)]) AS state FROM agreement_changes
    QUALIFY row_number() OVER (PARTITION BY agreement_id, changed_at ORDER BY change_id DESC) = 1
),
starts AS (FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY agreement_id ORDER BY changed_at)),
periods AS (SELECT *, lead(changed_at) OVER (PARTITION BY agreement_id ORDER BY changed_at) AS valid_to FROM starts)
SELECT agreement_id, row_number() OVER (PARTITION BY agreement_id ORDER BY changed_at)::INT AS version_no,
       changed_at AS valid_from, valid_to, customer_id, monthly_payment, lower(status) AS status
FROM periods WHERE NOT is_deleted
