WITH RECURSIVE sound AS (
    FROM agreements WHERE customer_id IS NOT NULL AND asset_type IS NOT NULL AND end_date > start_date
),
linked AS (
    SELECT a.agreement_id, a.start_date, first(b.agreement_id ORDER BY b.end_date DESC, b.agreement_id) AS previous_id
    FROM sound a LEFT JOIN sound b
        ON b.customer_id = a.customer_id AND b.asset_type = a.asset_type AND a.start_date - b.end_date BETWEEN 0 AND 31
    GROUP BY 1, 2
),
chains AS (
    SELECT agreement_id, previous_id, agreement_id AS first_id, start_date AS first_start_date, 0 AS renewal_no
    FROM linked WHERE previous_id IS NULL
    UNION ALL
    SELECT l.agreement_id, l.previous_id, first_id, first_start_date, renewal_no + 1
    FROM chains c JOIN linked l ON l.previous_id = c.agreement_id
)
SELECT * FROM chains
