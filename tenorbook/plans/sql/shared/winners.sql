-- Each agreement's last change.
winners AS (
    SELECT * FROM agreement_changes
    QUALIFY row_number() OVER (PARTITION BY agreement_id ORDER BY changed_at DESC, change_id DESC) = 1
)
