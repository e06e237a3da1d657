WITH watched AS (
    SELECT asset_type, start_date, least(end_date, DATE '2025-12-31') AS watched_until, (
        SELECT min(payment_date) FROM payments p
        WHERE p.agreement_id = a.agreement_id AND is_late
          AND payment_date BETWEEN start_date AND least(end_date, DATE '2025-12-31')) AS first_late
    FROM agreements a WHERE start_date <= DATE '2025-12-31' AND (end_date IS NULL OR end_date > start_date)
),
ages AS (
    SELECT asset_type, (first_late - start_date)::INT AS age_days, count(*) AS event_count
    FROM watched WHERE first_late IS NOT NULL GROUP BY 1, 2
),
counted AS (
    SELECT asset_type, age_days, (
        SELECT count(*) FROM watched w
        WHERE w.asset_type IS NOT DISTINCT FROM ages.asset_type
          AND coalesce(first_late, watched_until) - start_date >= age_days) AS at_risk, event_count
    FROM ages
)
SELECT *, product(1 - event_count / at_risk) OVER (PARTITION BY asset_type ORDER BY age_days) AS survival FROM counted
