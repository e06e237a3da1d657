WITH monthly AS (
    SELECT asset_type, date_trunc('month', payment_date)::DATE AS payment_month, count(*) AS payment_count,
           count(*) FILTER (is_late) AS late_count,
           (floor(10000 * late_count / payment_count + 0.5) / 100)::DECIMAL(5, 2) AS late_rate
    FROM payments JOIN agreements USING (agreement_id) WHERE payment_date IS NOT NULL GROUP BY 1, 2
)
SELECT *,
       (SELECT floor(10000 * sum(o.late_count) / sum(o.payment_count) + 0.5) / 100 FROM monthly o
        WHERE o.asset_type IS NOT DISTINCT FROM m.asset_type
          AND datediff('month', o.payment_month, m.payment_month) BETWEEN 0 AND 2)::DECIMAL(5, 2) AS late_rate_3m,
       (SELECT m.late_rate - o.late_rate FROM monthly o
        WHERE o.asset_type IS NOT DISTINCT FROM m.asset_type
          AND datediff('month', o.payment_month, m.payment_month) = 12)::DECIMAL(5, 2) AS change_on_year
FROM monthly m
