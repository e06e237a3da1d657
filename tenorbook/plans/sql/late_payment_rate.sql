SELECT asset_type, (floor(10000 * count(*) FILTER (is_late) / count(*) + 0.5) / 100)::DECIMAL(5, 2) AS late_payment_rate
FROM payments JOIN agreements USING (agreement_id) GROUP BY 1 HAVING count(*) > 100
