SELECT DISTINCT payment_id, change_id, agreement_id, changed_at AS closed_at, paid_at, amount_paid
FROM payment_feed JOIN agreement_changes USING (agreement_id)
WHERE (is_deleted OR lower(status) = 'closed') AND amount_paid > 0
  AND paid_at > changed_at AND paid_at <= changed_at + INTERVAL 720 HOUR
