WITH priced AS (
    SELECT segment, asset_type, monthly_payment * 12 AS list_price, unnest([
        {scenario: 'current', car: 0.95, fleet: 0.90},
        {scenario: 'doubled', car: 0.90, fleet: 0.80},
        {scenario: 'fleet_only', car: 1.00, fleet: 0.90}], recursive := true)
    FROM agreements LEFT JOIN customers USING (customer_id)
    WHERE lower(status) = 'active' AND upper(currency) = 'EUR' AND monthly_payment IS NOT NULL
),
totals AS (
    SELECT scenario, segment, count(*) AS agreement_count,
           sum(list_price * CASE asset_type WHEN 'CAR' THEN car WHEN 'FLEET' THEN fleet ELSE 1 END)::DECIMAL(28, 4)
               AS annual_cost,
           (sum(list_price) - annual_cost)::DECIMAL(28, 4) AS discount_given
    FROM priced GROUP BY 1, 2
)
SELECT *, (annual_cost - sum(annual_cost) FILTER (scenario = 'current') OVER (PARTITION BY segment))::DECIMAL(28, 4)
              AS change_from_current
FROM totals
