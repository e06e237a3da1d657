WITH counts AS (SELECT agreement_id, count(*) AS payment_count FROM payments GROUP BY 1)
SELECT * FROM agreements JOIN counts USING (agreement_id)
WHERE status = 'ACTIVE' AND year(start_date) = 2023 AND payment_count > 5
