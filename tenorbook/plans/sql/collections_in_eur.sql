WITH paid AS (
    SELECT payment_date, amount_paid::DECIMAL(24, 2) AS amount_paid, upper(currency) AS currency, country
    FROM payments JOIN agreements USING (agreement_id) LEFT JOIN customers USING (customer_id)
    WHERE payment_date IS NOT NULL AND amount_paid IS NOT NULL
),
rated AS (
    SELECT paid.*, if(paid.currency = 'EUR', 1, eur_per_unit) AS rate
    FROM paid ASOF LEFT JOIN (FROM exchange_rates WHERE eur_per_unit IS NOT NULL) r
        ON r.currency = paid.currency AND payment_date >= rate_date
)
SELECT date_trunc('month', payment_date)::DATE AS payment_month, country, count(*) AS payment_count,
       count(*) FILTER (rate IS NULL) AS unconverted_count,
       round(coalesce(sum(amount_paid * rate), 0), 2)::DECIMAL(28, 2) AS collected_eur
FROM rated GROUP BY 1, 2
