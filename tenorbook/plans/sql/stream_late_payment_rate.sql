WITH windowed AS (
    SELECT asset_type, is_late, date_trunc('week', paid_at)::DATE - 7 * unnest(range(12))::INT AS window_start
    FROM (SELECT DISTINCT * FROM payment_feed WHERE paid_at IS NOT NULL) JOIN agreements USING (agreement_id)
)
SELECT window_start, asset_type, count(*) AS payment_count, count(*) FILTER (is_late) AS late_count,
       (floor(10000 * late_count / payment_count + 0.5) / 100)::DECIMAL(5, 2) AS late_payment_rate
FROM windowed GROUP BY 1, 2 HAVING payment_count > 100
