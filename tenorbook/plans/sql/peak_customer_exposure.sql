WITH sound AS (
    SELECT * REPLACE (upper(currency) AS currency) FROM agreements WHERE monthly_payment > 0 AND end_date > start_date
)
SELECT customer_id, currency, sum(monthly_payment)::DECIMAL(22, 2) AS peak_exposure, peak_date,
       count(*) AS agreements_at_peak
FROM (SELECT DISTINCT customer_id, currency, start_date AS peak_date FROM sound)
JOIN sound USING (customer_id, currency)
WHERE start_date <= peak_date AND peak_date < end_date
GROUP BY customer_id, currency, peak_date
QUALIFY row_number() OVER (PARTITION BY customer_id, currency ORDER BY peak_exposure DESC, peak_date) = 1
