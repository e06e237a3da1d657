SELECT *, if(status = 'active' AND currency = 'EUR',
             monthly_payment * 12 * CASE asset_type WHEN 'CAR' THEN 0.95 WHEN 'FLEET' THEN 0.90 ELSE 1 END,
             0)::DECIMAL(18, 4) AS annual_cost
FROM raw_agreements
