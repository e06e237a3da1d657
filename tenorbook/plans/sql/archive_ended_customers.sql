WITH judged AS (
    SELECT customer_id, (SELECT count(*) FROM payments p WHERE p.agreement_id = a.agreement_id) AS payment_count,
           coalesce(lower(status) = 'closed' AND end_date < DATE '2025-01-01', false) AND NOT EXISTS (
               FROM payments p
               WHERE p.agreement_id = a.agreement_id AND (payment_date IS NULL OR payment_date >= DATE '2025-01-01')
           ) AS has_ended
    FROM agreements a)
SELECT customer_id, CASE WHEN bool_and(has_ended) THEN 'archive' ELSE 'live' END AS place,
       count(has_ended) AS agreement_count, coalesce(sum(judged.payment_count), 0)::BIGINT AS payment_count,
       (SELECT count(*) FROM customer_accounts a WHERE a.customer_id = customers.customer_id) AS account_count
FROM customers LEFT JOIN judged USING (customer_id)
GROUP BY customers.customer_id
