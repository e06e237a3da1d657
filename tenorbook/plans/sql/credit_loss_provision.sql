WITH ${instalments},
days AS (SELECT unnest([DATE '2024-12-31', DATE '2025-12-31']) AS day),
paid AS (
    SELECT agreement_id, day, sum(amount_paid) AS paid FROM payments JOIN days ON payment_date <= day GROUP BY ALL),
positions AS (
    SELECT agreement_id, day, (sum(monthly_payment) - coalesce(min(paid), 0))::DECIMAL(22, 2) AS outstanding,
           day - min(due_date) FILTER (instalment_no * monthly_payment > coalesce(paid, 0)) AS behind
    FROM (FROM instalments, days) LEFT JOIN paid USING (agreement_id, day)
    GROUP BY agreement_id, day),
running AS (
    SELECT agreement_id, day, upper(currency) AS currency, asset_type, outstanding,
           CASE WHEN behind <= 0 THEN 'current' WHEN behind <= 30 THEN '1-30' WHEN behind <= 60 THEN '31-60'
                WHEN behind <= 90 THEN '61-90' ELSE 'over_90' END AS age_band
    FROM positions JOIN agreements USING (agreement_id)
    WHERE start_date <= day AND outstanding > 0),
present AS (FROM running WHERE day = DATE '2025-12-31'),
history AS (
    SELECT past.asset_type, past.age_band, (present.age_band IS NOT DISTINCT FROM 'over_90')::INT AS defaulted
    FROM running past LEFT JOIN present USING (agreement_id)
    WHERE past.day = DATE '2024-12-31'),
by_type AS (SELECT asset_type, age_band, avg(defaulted) AS rate FROM history GROUP BY ALL),
by_band AS (SELECT age_band, avg(defaulted) AS rate FROM history GROUP BY ALL)
SELECT agreement_id, currency, present.age_band, outstanding,
       CASE WHEN present.age_band = 'over_90' THEN 1 ELSE coalesce(by_type.rate, by_band.rate) END AS default_rate,
       outstanding * default_rate * 0.45 AS expected_loss
FROM present
LEFT JOIN by_type ON by_type.age_band = present.age_band AND by_type.asset_type IS NOT DISTINCT FROM present.asset_type
LEFT JOIN by_band ON by_band.age_band = present.age_band
