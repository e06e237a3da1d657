WITH rated AS (
    SELECT customer_id, if(lower(status) = 'active', monthly_payment::DECIMAL(24, 2), NULL) AS payment,
           if(upper(currency) = 'EUR', 1, (
               SELECT eur_per_unit FROM exchange_rates r
               WHERE r.currency = upper(a.currency) AND rate_date <= DATE '2025-12-31' AND eur_per_unit IS NOT NULL
               ORDER BY rate_date DESC LIMIT 1)) AS rate
    FROM agreements a
)
SELECT coalesce(customer_id, 'UNKNOWN') AS customer_id,
       round(coalesce(sum(payment * rate), 0), 2)::DECIMAL(28, 2) AS exposure_eur,
       count(payment * rate) AS converted_count, count(payment) FILTER (rate IS NULL) AS unconverted_count
FROM rated GROUP BY 1
