WITH frequent AS (SELECT agreement_id FROM payments GROUP BY 1 HAVING count(*) > 5)
SELECT * FROM agreements SEMI JOIN frequent USING (agreement_id)
WHERE upper(status) = 'ACTIVE' AND year(start_date) = 2023
