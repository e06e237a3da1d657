SELECT DISTINCT payment_id,
       concat_ws(',',
           if(p.agreement_id IS DISTINCT FROM f.agreement_id, 'agreement_id', NULL),
           if(p.payment_date IS DISTINCT FROM f.paid_at::DATE, 'payment_date', NULL),
           if(p.amount_paid IS DISTINCT FROM f.amount_paid, 'amount_paid', NULL),
           if(p.is_late IS DISTINCT FROM f.is_late, 'is_late', NULL)) AS differing_columns,
       p.agreement_id AS stored_agreement_id, f.agreement_id AS feed_agreement_id,
       p.payment_date AS stored_payment_date, f.paid_at::DATE AS feed_payment_date,
       p.amount_paid AS stored_amount_paid, f.amount_paid AS feed_amount_paid,
       p.is_late AS stored_is_late, f.is_late AS feed_is_late
FROM payments p JOIN payment_feed f USING (payment_id)
WHERE differing_columns <> ''
