WITH ${winners},
scored AS (
    SELECT customer_id, monthly_payment, status FROM winners WHERE NOT is_deleted
    UNION ALL SELECT customer_id, monthly_payment, status FROM agreements ANTI JOIN winners USING (agreement_id)
),
${scores}
SELECT * FROM scores
